"""Multinomial logistic regression by damped Newton steps, alone or many models at once.

Spark's own solver gives up when a few extreme feature values make its line search
overflow. Newton steps from sums in log space reach the optimum there too. A bounded
sample of every class is fitted first, in memory, and the passes over all rows start from
its optimum. Each pass serves all models that are not finished. Only the sums of their
gradients and second derivatives, whose size depends on classes and features alone,
reach the caller.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsheet.operators.features import as_array
from fieldsheet.session import scratch_table

#: Sampled rows of each class that the first fit in memory uses.
SAMPLE_PER_CLASS = 5000


class NotConverged(RuntimeError):
    """The optimum was not reached within the step limit."""


def batch_sums(x: np.ndarray, label: np.ndarray, weights: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
    """Loss, gradient and second derivatives of a batch, flattened into one array.

    ``x`` ends in a column of ones; ``weights`` has a row of coefficients for each class.
    ``share`` tells how many rows each row stands for, 1 by default.
    """
    n, k = len(x), len(weights)
    margin = x @ weights.T
    margin -= margin.max(axis=1, keepdims=True)
    log_total = np.log(np.exp(margin).sum(axis=1))
    p = np.exp(margin - log_total[:, None])
    loss = log_total - margin[np.arange(n), label]
    shared = x if share is None else x * share[:, None]
    gradient = (p - np.eye(k)[label]).T @ shared
    spread = (p[:, :, None] * x[:, None, :]).reshape(n, -1)
    curvature = -(spread.T @ (spread if share is None else spread * share[:, None]))
    width = x.shape[1]
    for c in range(k):
        own = slice(c * width, (c + 1) * width)
        curvature[own, own] += spread[:, own].T @ shared
    return np.concatenate(([loss.sum() if share is None else loss @ share], gradient.ravel(), curvature.ravel()))


@dataclass
class Fit:
    """One model on its way to the optimum of its summed log loss, plus ``strength`` / 2 times
    the row count and the squared coefficients of the standardised features.

    Rows whose fold is ``left_out`` take no part. ``trial`` holds the coefficients to evaluate
    next; :meth:`take` receives their sums and chooses the next ones until ``done``.
    """

    mean: np.ndarray
    scale: np.ndarray
    count: np.ndarray
    tolerance: float
    strength: float = 0.0
    left_out: int = -1
    damping: float = 1e-3
    streak: int = 0  # steps accepted in a row, or rejected if negative; damping changes faster the longer it is
    done: bool = False
    loss: float = np.inf
    weights: np.ndarray | None = None
    trial: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        if self.trial is None:
            self.trial = np.zeros((len(self.count), len(self.mean) + 1))

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])

    def take(self, flat: np.ndarray) -> None:
        size, slopes = self.trial.size, self.trial.copy()
        slopes[:, -1] = 0  # intercepts stay free
        pull = self.strength * self.count.sum()
        loss = flat[0] + pull / 2 * (slopes**2).sum()
        if np.isfinite(loss) and loss <= self.loss * (1 + 1e-14):
            free = np.ones_like(slopes)
            free[:, -1] = 0
            self.streak = max(self.streak, 0) + (self.weights is not None)
            self.damping = max(self.damping / 10**self.streak, 1e-12)
            self.weights, self.loss = self.trial, loss
            self.gradient = flat[1 : size + 1] + pull * slopes.ravel()
            self.curvature = flat[size + 1 :].reshape(size, size) + np.diag(pull * free.ravel())
            allowed = self.tolerance * np.repeat(np.maximum(self.count, 1), self.weights.shape[1])
            self.done = bool((np.abs(self.gradient) <= allowed).all())
        else:
            self.streak = min(self.streak, 0) - 1
            self.damping = max(self.damping, 1e-8) * 10 ** min(-self.streak, 3)
        if not self.done and self.weights is not None:
            # each parameter is damped by its own curvature, so rare classes move as fast as common ones
            ridge = np.diag(self.damping * np.diag(self.curvature) + 1e-12 * np.trace(self.curvature) / size)
            step = np.linalg.lstsq(self.curvature + ridge, -self.gradient, rcond=None)[0]
            self.trial = self.weights + step.reshape(self.weights.shape)

    def plain(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients and intercepts for features that are not standardised."""
        slopes = self.weights[:, :-1] / self.scale
        return slopes, self.weights[:, -1] - slopes @ self.mean


def evaluate(rows: DataFrame, fits: Sequence[Fit]) -> None:
    """One pass over rows of ``y``, ``fold`` and the features: each unfinished fit takes its next sums."""
    active = [(i, f.trial, f) for i, f in enumerate(fits) if not f.done]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            x, y, fold = batch.iloc[:, 2:].to_numpy(float), batch["y"].to_numpy(), batch["fold"].to_numpy()
            for i, trial, fit in active:
                own = fold != fit.left_out
                part = batch_sums(fit.standard(x[own]), y[own], trial) if own.any() else 0
                total[i] = total.get(i, 0) + part
        for i, sums in total.items():
            if not np.isscalar(sums):
                yield pd.DataFrame({"fit": i, "i": np.arange(len(sums)), "v": sums})

    found = rows.mapInPandas(add, "fit int, i int, v double").groupBy("fit", "i").agg(F.sum("v").alias("v")).toPandas()
    for i, sums in found.sort_values("i").groupby("fit"):
        fits[i].take(sums["v"].to_numpy())


def narrow_rows(df: DataFrame, features: str, label: str, fold: str | None = None) -> tuple[DataFrame, int, int]:
    """Columns ``y``, ``fold`` and ``x0``, ``x1``, ..., with the numbers of classes and features."""
    rows = df.select(
        F.col(label).cast("int").alias("y"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), as_array(features).alias("x")
    )
    facts = rows.agg(F.max("y").alias("k"), F.max(F.size("x")).alias("d")).first()
    if facts["k"] is None:
        raise ValueError("there are no rows to learn from")
    rows = rows.select("y", "fold", *[F.col("x")[i].alias(f"x{i}") for i in range(facts["d"])])
    # every pass reads these narrow rows again; they are written as a file for each core at least
    parts = max(rows.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts), facts["k"] + 1, facts["d"]


def fold_moments(rows: DataFrame, k: int, d: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of each class, and mean and variance of each feature, of every fold."""
    stats = [f(f"x{i}").alias(f"{name}{i}") for name, f in (("m", F.avg), ("v", F.var_pop)) for i in range(d)]
    found = {r["fold"]: (np.zeros(k), np.array(r[1 : d + 1], float), np.array(r[d + 1 :], float)) for r in rows.groupBy("fold").agg(*stats).collect()}
    for r in rows.groupBy("fold", "y").count().collect():
        found[r["fold"]][0][r["y"]] = r["count"]
    return found


def pooled(moments: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class counts, mean and sample deviation of several folds together; a constant feature gets deviation 1."""
    n = np.array([count.sum() for count, _, _ in moments])[:, None]
    means, variances = (np.array([m[i] for m in moments]) for i in (1, 2))
    mean = (n * means).sum(axis=0) / n.sum()
    squares = (n * (variances + (means - mean) ** 2)).sum(axis=0)
    scale = np.sqrt(squares / max(n.sum() - 1, 1))
    scale[(variances == 0).all(axis=0) & (means == means[0]).all(axis=0)] = 1.0
    return sum(count for count, _, _ in moments), mean, scale


def sample_optimum(rows: DataFrame, fits: Sequence[Fit], per_class: int = SAMPLE_PER_CLASS, seed: int = 1, most_steps: int = 300) -> None:
    """Start each fit from the optimum of a sample of about ``per_class`` rows of each class.

    The farther a row's features lie from their means, the likelier it is drawn: a few
    mistyped readings move the optimum as much as thousands of others. Each row stands for
    as many as its chance left out, so the optimum lies near the one over all rows.
    """
    total = np.max([f.count for f in fits], axis=0)
    mean, scale = fits[0].mean, fits[0].scale
    far = sum((((F.col(f"x{i}") - float(mean[i])) / float(scale[i])) ** 2 for i in range(len(mean))), F.lit(1.0))
    base = F.element_at(F.array(*[F.lit(float(per_class / max(n, 1) / (1 + len(mean)))) for n in total]), F.col("y") + 1)
    chance = F.least(F.lit(1.0), base * far)
    sample = rows.withColumn("chance", chance).where(F.rand(seed) < F.col("chance")).toPandas()
    if sample.empty:
        return
    all_share = 1 / sample.pop("chance").to_numpy()
    all_x, all_y, fold = sample.iloc[:, 2:].to_numpy(float), sample["y"].to_numpy(), sample["fold"].to_numpy()
    start = None
    for fit in fits:
        own = fold != fit.left_out
        x, y = fit.standard(all_x[own]), all_y[own]
        sampled = np.bincount(y, all_share[own], minlength=len(fit.count))
        if not own.any() or (sampled[fit.count > 0] == 0).any():
            continue  # a class without sampled rows would start infinitely far away
        share = all_share[own] * (fit.count / np.where(sampled > 0, sampled, 1))[y]
        trial = Fit(fit.mean, fit.scale, fit.count, fit.tolerance, fit.strength, trial=start)
        for _ in range(most_steps):
            trial.take(batch_sums(x, y, trial.trial, share))
            if trial.done:
                break
        fit.trial = start = trial.weights


def fit_softmax(
    df: DataFrame, features: str, label: str, tolerance: float = 1e-4, most_steps: int = 200, strength: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (class by feature) and intercepts at the optimum.

    ``strength`` / 2 times the squared coefficients of the standardised features is added to
    the mean log loss; by default there is no regularisation.

    Labels are 0, 1, 2 and so on. The fit ends when every class's predicted total, and its
    probability-weighted sum of each feature in standard deviations, is within
    ``tolerance`` of the class's row count. It raises :class:`NotConverged` otherwise.
    """
    rows, k, d = narrow_rows(df, features, label)
    with scratch_table(rows, "fit-rows") as written:
        count, mean, scale = pooled(list(fold_moments(written, k, d).values()))
        fit = Fit(mean, scale, count, tolerance, strength)
        run_to_optimum(written, [fit], most_steps)
    return fit.plain()


def run_to_optimum(rows: DataFrame, fits: Sequence[Fit], most_steps: int = 200) -> int:
    """Fit all models to their optimum and return the passes over ``rows`` that it took."""
    sample_optimum(rows, fits)
    for step in range(most_steps + 1):
        if all(f.done for f in fits):
            return step
        evaluate(rows, fits)
    if all(f.done for f in fits):
        return most_steps + 1
    raise NotConverged(f"logistic regression did not converge in {most_steps} steps (loss {max(f.loss for f in fits if not f.done):.6g})")
