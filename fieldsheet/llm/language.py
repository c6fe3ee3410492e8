"""Language identification of whole texts and of the spans of mixed-language texts.

Each word gets a score per language from the letter trigrams that it is made of. The
script of a word narrows the languages that may claim it. A Viterbi pass over the words
then finds the best labelling when every change of language costs a fixed penalty, so a
borrowed word stays in its sentence while a quoted paragraph gets its own span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.llm.codepoints import SCRIPTS, letters, tables
from fieldsheet.sources import read_table

UNDETERMINED = "und"
TABLE_BITS = 17
#: Code points scored at a time, and labelled side by side, which bound the memory of a task.
SLICE = 1 << 17
GROUP = 1 << 20


@dataclass
class LanguageModel:
    """Log-probabilities of hashed letter trigrams per language, and the scripts of each."""

    languages: list[str]
    trigrams: np.ndarray  # (2**TABLE_BITS, languages) float32
    scripts: np.ndarray  # (scripts, languages) bool
    penalty: float


def _codes(low: np.ndarray) -> np.ndarray:
    """Hashed trigram around each code point; neighbours that are no letters count as a word's edge."""
    before = np.concatenate(([0], low[:-1])).astype(np.uint64)
    after = np.concatenate((low[1:], [0])).astype(np.uint64)
    mixed = (before << np.uint64(42)) ^ (low.astype(np.uint64) << np.uint64(21)) ^ after
    return (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def _words(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters."""
    edge = np.diff(np.concatenate(([0], (low != 0).view(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def train_language_model(
    docs: DataFrame, text: str, lang: str, key: str, docs_per_language: int = 1000, penalty: float = 12.0, seed: int = 7
) -> LanguageModel:
    """Learn trigram scores from labelled rows; rows without a text or a language are ignored.

    The fit uses at most about ``docs_per_language`` texts of each language, picked by a
    hash of ``key``. Executors count their trigrams; only the sums by trigram, whose
    number is fixed for a language, reach the caller.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l"))
    rows = rows.where(F.col("t").isNotNull() & F.col("l").isNotNull())
    share = rows.groupBy("l").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "k"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = rows.join(F.broadcast(share), "l").where(drawn).select("l", "t")
    sums = sample.mapInPandas(_count_trigrams, "l string, code int, n long").groupBy("l", "code").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    languages = sorted(found["l"].unique())
    counts = np.zeros((len(languages), (1 << TABLE_BITS) + len(SCRIPTS)))
    counts[np.searchsorted(languages, found["l"].to_numpy(str)), found["code"]] = found["n"]
    trigrams, seen = counts[:, : 1 << TABLE_BITS].T + 0.2, counts[:, 1 << TABLE_BITS :].T
    scores = np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32)
    # a stray foreign word in the samples does not make its script one of the language's own
    return LanguageModel(languages, scores, seen > 0.01 * seen.sum(axis=0), penalty)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count hashed trigrams by language; the codes behind them count letters by script."""
    _, script_of = tables()
    for batch in batches:
        for name, texts in batch.groupby("l")["t"]:
            total = np.zeros((1 << TABLE_BITS) + len(SCRIPTS), np.int64)
            for low in map(letters, texts):
                codes = np.concatenate((_codes(low)[low != 0].astype(np.int64), (1 << TABLE_BITS) + script_of[low[low != 0]].astype(np.int64)))
                total += np.bincount(codes, minlength=len(total))
            at = np.flatnonzero(total)
            yield pd.DataFrame({"l": name, "code": at, "n": total[at]})


def _emissions(
    model: LanguageModel, low: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word in each language, relative to the best one that its script allows,
    and whether any learned language uses that script."""
    out = np.empty((len(starts), len(model.languages)), np.float32)
    _, script_of = tables()
    codes = _codes(low)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE)))
        first, last = starts[at], ends[to - 1]
        gathered = model.trigrams[codes[first:last]]
        gathered[low[first:last] == 0] = 0
        out[at:to] = np.add.reduceat(gathered, starts[at:to] - first, axis=0)
        at = to
    allowed = model.scripts[script_of[low[starts]]]
    out[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4
    out -= out.max(axis=1, keepdims=True)
    known = allowed.any(axis=1)
    out[~known] = 0
    return np.maximum(out, -1e4), known


def _viterbi(scores: np.ndarray, first: np.ndarray, length: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; texts (``first`` word, ``length``) advance side by side."""
    label = np.zeros(len(scores), np.uint8)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    longest = int(length[0]) if len(length) else 0
    if not longest:
        return label
    alive = np.searchsorted(-length, -np.arange(longest), side="left")  # texts with more than t words
    switched = np.zeros(scores.shape, bool)
    origin = np.zeros(len(scores), np.uint8)
    state = scores[first[: alive[0]]].copy()
    for t in range(1, longest):
        n = alive[t]
        rows = first[:n] + t
        kept = state[:n]
        best = kept.argmax(axis=1)
        jump = kept[np.arange(n), best][:, None] - penalty
        switched[rows] = jump > kept
        origin[rows] = best
        state[:n] = np.maximum(kept, jump) + scores[rows]
        state[:n] -= state[:n].max(axis=1, keepdims=True)
    current = state.argmax(axis=1).astype(np.uint8)
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        rows = first[:n] + t
        label[rows] = current[:n]
        current[:n] = np.where(switched[rows, current[:n]], origin[rows], current[:n])
    return label


def label_texts(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """Language, score and spans of each text, see ``identify``."""
    words, firsts, lengths, parts, at = [], [], [], [], 0
    group: list[np.ndarray] = []

    def score() -> None:
        if group:
            low = np.concatenate([x for one in group for x in (one, [0])]).astype(np.uint32)
            parts.append(_emissions(model, low, *_words(low)))
            group.clear()

    for text in texts:
        low = letters(text or "")
        starts, ends = _words(low) if model.languages else (low[:0], low[:0])
        words.append((starts.astype(np.int64), ends.astype(np.int64)))
        firsts.append(at)
        lengths.append(len(starts))
        at += len(starts)
        if len(starts):
            group.append(low)
            if sum(map(len, group)) > SLICE:
                score()
    score()
    scores = np.concatenate([s for s, _ in parts] or [np.zeros((0, len(model.languages)), np.float32)])
    known = np.concatenate([k for _, k in parts] or [np.zeros(0, bool)])
    label = _viterbi(scores, np.array(firsts, np.int64), np.array(lengths, np.int64), model.penalty)
    names, shares, spans = [], [], []
    for (starts, ends), first, n in zip(words, firsts, lengths):
        if not n:
            names.append(UNDETERMINED)
            shares.append(0.0)
            spans.append([])
            continue
        own, size = label[first : first + n], ends - starts
        weight = np.bincount(own, size * (0.001 + known[first : first + n]), len(model.languages))
        best = int(weight.argmax())
        names.append(model.languages[best])
        shares.append(float((size * ((own == best) & known[first : first + n])).sum() / size.sum()))
        turn = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [n]))
        spans.append(
            [(int(starts[a]), int(ends[b - 1]), model.languages[own[a]]) for a, b in zip(turn[:-1], turn[1:])]
        )
    return pd.DataFrame({"lang_pred": names, "score": shares, "spans": spans})


RESULT = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


def _as_structs(found: pd.DataFrame) -> pa.StructArray:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    columns = pa.array(found["lang_pred"], pa.string()), pa.array(found["score"], pa.float64()), pa.array(found["spans"], pa.list_(span))
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def identify(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``spans`` for each text.

    ``lang_pred`` is the language that covers most letters, ``score`` the share of
    letters in its spans, and each span gives start and end in code points. A NULL text
    or one without a letter gets ``und``, score 0 and no span. Letters of a script that
    no learned language uses support none of them. A tie goes to the first language by name.
    """

    @F.arrow_udf(RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # only one group's texts become Python objects at a time
            sizes = pa.compute.fill_null(pa.compute.utf8_length(batch), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // GROUP
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            parts = [label_texts(model, batch[a:b].to_pylist()) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.concat_arrays([_as_structs(p) for p in parts])

    return label(text)


def _held_out(key: str) -> Column:
    """A quarter of the rows, by a checksum of the key, which no fit may see."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _held_out("doc_id")
    model = train_language_model(docs.where(~held_out), "text", "lang", "doc_id")
    return docs.select(
        "doc_id", held_out.alias("held_out"), identify(model, "text").alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str, least_score: float = 0.3) -> DataFrame:
    """Drop documents without letters, and those in which no learned language prevails."""
    held_out = _held_out("doc_id")
    model = train_language_model(docs.where(~held_out), "text", "lang", "doc_id")
    if not model.languages:
        return docs.limit(0)
    found = "_language_found"
    rows = docs.withColumn(found, identify(model, "text"))
    return rows.where((F.col(f"{found}.lang_pred") != UNDETERMINED) & (F.col(f"{found}.score") >= least_score)).drop(found)
