"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few toxic texts are ever confirmed, and the rest of a corpus is unlabelled, not clean.
The classifier therefore minimises the non-negative positive-unlabelled risk: the loss of
unlabelled texts as negatives, less the part that the toxic texts hidden among them add,
which the class prior tells. Where that difference falls below zero the fit is memorising
its positives, and the step is taken back.

A text is known by its words and by the stems that several of them share, so insults are
also recognised in endings that no training text had.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.session import materialize
from fieldsheet.sources import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count beside whole words.
STEMS = (4, 5, 6, 7)


@dataclass
class ToxicityModel:
    """Weight of each known word or stem, applied once for each text that holds it."""

    weights: dict[str, float]
    bias: float


def text_features(text: str | None) -> set[str]:
    """Words of a text, and the stems that several of them share."""
    found = set(WORD.findall(text.lower())) if text else set()
    stems = Counter(w[:n] for n in STEMS for w in found if len(w) >= n)
    return found.union(s + "-" for s, n in stems.items() if n > 1)


def _features(text: Column | str) -> Column:
    @F.pandas_udf("array<string>")
    def found(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: list(text_features(t)))

    return found(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_positive_unlabelled(
    positive: list[set[str]], unlabelled: list[set[str]], prior: float, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4
) -> ToxicityModel:
    """Fit word weights by the non-negative positive-unlabelled logistic risk.

    ``prior`` is the share of positives among all texts. Each text is the set of its words
    that shall get a weight. Without positives, unlabelled texts or words the score is the
    prior for every text.
    """
    prior = float(np.clip(prior, 1e-4, 0.9))
    bias = float(np.log(prior / (1 - prior)))
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*positive, *unlabelled)))}
    if not positive or not unlabelled or not vocabulary:
        return ToxicityModel({}, bias)
    texts = [*positive, *unlabelled]
    columns = [np.array(sorted(vocabulary[w] for w in words), np.int64) for words in texts]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
    column = np.concatenate(columns)
    is_positive = np.arange(len(texts)) < len(positive)
    n_p, n_u, size = len(positive), len(unlabelled), len(vocabulary)
    w, moment, scale = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = bias
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[column], len(texts)) + w[-1]
        p = _sigmoid(margin)
        as_negative = np.logaddexp(0, margin)
        negative_risk = as_negative[~is_positive].mean() - prior * as_negative[is_positive].mean()
        slope = np.where(is_positive, -prior * p / n_p, p / n_u)
        if negative_risk >= 0:
            slope = slope + np.where(is_positive, prior * (p - 1) / n_p, 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, slope[row], size) + ridge * w[:-1], slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({word: float(w[i]) for word, i in vocabulary.items()}, float(w[-1]))


def telling_words(sample: DataFrame, least_texts: int = 3, least_z: float = 5.0) -> list[str]:
    """Words whose frequency among positive texts differs from that among the others.

    ``sample`` has ``positive`` and ``words``, an array without repeats. The difference must
    be ``least_z`` standard errors. ``least_texts`` positives must hold the word, or ten
    times as many others.
    """
    mark = F.col("positive").cast("int")
    size = sample.agg(F.coalesce(F.sum(mark), F.lit(0)).alias("p"), F.coalesce(F.sum(1 - mark), F.lit(0)).alias("u")).first()
    if not size["p"] or not size["u"]:
        return []
    held = sample.select(mark.alias("mark"), F.explode("words").alias("word")).where("word != ''")
    held = held.groupBy("word").agg(F.sum("mark").alias("p"), F.sum(1 - F.col("mark")).alias("u"))
    share = (F.col("p") + F.col("u")) / (size["p"] + size["u"])
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / size["p"] + 1 / size["u"]))
    often = (F.col("p") >= least_texts) | (F.col("u") >= 10 * least_texts)
    differs = F.abs(F.col("p") / size["p"] - F.col("u") / size["u"]) >= least_z * error
    return sorted(r["word"] for r in held.where(often & differs).select("word").collect())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str, key: str, label: str,
    most_positive: int = 4000, most_unlabelled: int = 12000, seed: int = 11,
) -> ToxicityModel:
    """Fit on at most about ``most_positive`` toxic and ``most_unlabelled`` unlabelled texts.

    A row counts as toxic where ``label`` is 1. The class prior is the share of toxic
    rows among all labelled ones. Both samples are picked by a hash of ``key``.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).alias("mark")).dropna()
    counted = marks.agg(F.count("*").alias("n"), F.coalesce(F.sum("mark"), F.lit(0)).alias("toxic")).first()
    total = docs.count()
    part = F.pmod(F.xxhash64(F.lit(seed), "k"), F.lit(1 << 30)) / float(1 << 30)
    toxic = marks.where("mark = 1").where(part < most_positive / max(counted["toxic"], 1)).select("k").distinct()
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t IS NOT NULL")
    words = _features("t")
    positive = texts.join(F.broadcast(toxic), "k").select(F.lit(True).alias("positive"), words.alias("words"))
    rest = texts.where(part < most_unlabelled / max(total, 1)).join(marks, "k", "left_anti")
    sample = materialize(positive.union(rest.select(F.lit(False), words)), "toxicity-sample")
    known = F.array(*map(F.lit, telling_words(sample))).cast("array<string>")
    texts = sample.select("positive", F.array_intersect("words", known).alias("words")).collect()
    own, other = ([set(r["words"]) for r in texts if r["positive"] == side] for side in (True, False))
    return fit_positive_unlabelled(own, other, counted["toxic"] / max(counted["n"], 1))


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Score from 0 to 1 of each whole text; an empty or NULL text gets that of no words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = model.weights.get
        for batch in batches:
            margins = [model.bias + sum(weight(w, 0.0) for w in text_features(t)) for t in batch]
            yield pd.Series(_sigmoid(np.array(margins, float)))

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out), "text", "doc_id", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
