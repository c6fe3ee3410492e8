"""A multivariate normal distribution fitted to rows with gaps, and the values it expects there.

The rows are summed up once, as count, means and covariances of each pattern of gaps. The
expectation-maximisation steps need nothing else, so they run on a few small matrices
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GapPattern:
    """Moments of the rows that have exactly the columns ``present``."""

    present: np.ndarray
    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class NormalModel:
    """Means and covariances of ``columns``; those without any value are left out."""

    columns: list[str]
    mean: np.ndarray
    covariance: np.ndarray


def gap_patterns(rows: DataFrame, columns: Sequence[str]) -> list[GapPattern]:
    """One pass over ``rows``: the moments of each pattern of NULLs that occurs, at most 2 to the number of columns."""
    bits = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))
    value = lambda c: F.coalesce(c, F.lit(0.0))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = rows.groupBy(bits.alias("bits")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(value(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(value(columns[i]), value(columns[j])).alias(f"c{i}_{j}") for i, j in pairs],
    )
    patterns = []
    for r in found.collect():
        present = np.array([r["bits"] >> i & 1 for i in range(len(columns))], bool)
        covariance = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = r[f"c{i}_{j}"]
        mean = np.array([r[f"m{i}"] for i in range(len(columns))])
        patterns.append(GapPattern(present, r["n"], mean, covariance))
    return sorted(patterns, key=lambda p: p.present.tolist())


def _regression(covariance: np.ndarray, have: np.ndarray, lack: np.ndarray) -> np.ndarray:
    """Slopes of the missing columns on the present ones."""
    return covariance[np.ix_(lack, have)] @ np.linalg.pinv(covariance[np.ix_(have, have)], hermitian=True)


def fit_normal(patterns: Sequence[GapPattern], columns: Sequence[str], tolerance: float = 1e-12, most_steps: int = 100_000) -> NormalModel:
    """Means and covariances that make all values likeliest.

    Works in standard deviations of the present values, so units don't matter. Rows
    without any value say nothing and are left out.
    """
    used = np.flatnonzero(np.any([p.present for p in patterns], axis=0)) if patterns else np.zeros(0, int)
    if not len(used):
        return NormalModel([], np.zeros(0), np.zeros((0, 0)))
    n = np.array([[p.count * p.present[i] for i in used] for p in patterns], float)
    means = np.array([p.mean[used] for p in patterns])
    centre = (n * means).sum(axis=0) / n.sum(axis=0)
    spread = (n * (np.array([np.diag(p.covariance)[used] for p in patterns]) + (means - centre) ** 2)).sum(axis=0) / n.sum(axis=0)
    unit = np.where(spread > 0, np.sqrt(spread), 1.0)
    rows = [
        (p.present[used], p.count, np.where(p.present[used], (p.mean[used] - centre) / unit, 0), p.covariance[np.ix_(used, used)] / np.outer(unit, unit))
        for p in patterns
        if p.present.any()
    ]
    total = sum(count for _, count, _, _ in rows)
    mean, covariance = np.zeros(len(used)), np.diag((spread > 0).astype(float))
    for _ in range(most_steps):
        first, second = np.zeros(len(used)), np.zeros((len(used), len(used)))
        for present, count, own, scatter in rows:
            have, lack = np.flatnonzero(present), np.flatnonzero(~present)
            filled, around = own.copy(), np.zeros_like(covariance)
            around[np.ix_(have, have)] = scatter[np.ix_(have, have)]
            if len(lack):
                slopes = _regression(covariance, have, lack)
                filled[lack] = mean[lack] + slopes @ (own[have] - mean[have])
                shared = slopes @ scatter[np.ix_(have, have)]
                around[np.ix_(lack, have)], around[np.ix_(have, lack)] = shared, shared.T
                left = covariance[np.ix_(lack, lack)] - slopes @ covariance[np.ix_(have, lack)]
                around[np.ix_(lack, lack)] = shared @ slopes.T + left
            first += count * filled
            second += count * (around + np.outer(filled, filled))
        new_mean = first / total
        new_covariance = second / total - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_covariance - covariance).max())
        mean, covariance = new_mean, new_covariance
        if moved <= tolerance:
            break
    return NormalModel([columns[i] for i in used], centre + unit * mean, covariance * np.outer(unit, unit))


def expected_values(model: NormalModel) -> dict[str, Column]:
    """For each column of the model its value, or what the row's other values let expect.

    One linear expression for each pattern of the other columns; a row without values gets the means.
    """
    index = range(len(model.columns))
    filled = {}
    for target in index:
        own = F.col(model.columns[target])
        guess = F.when(own.isNotNull(), own)
        others = [i for i in index if i != target]
        for bits in range(1 << len(others)):
            have = np.array([i for place, i in enumerate(others) if bits >> place & 1], int)
            fits = F.lit(True)
            for i in others:
                here = F.col(model.columns[i])
                fits = fits & (here.isNotNull() if i in have else here.isNull())
            slopes = _regression(model.covariance, have, np.array([target]))[0] if len(have) else []
            value = F.lit(float(model.mean[target]))
            for i, slope in zip(have, slopes):
                value = value + float(slope) * (F.col(model.columns[i]) - float(model.mean[i]))
            guess = guess.when(fits, value)
        filled[model.columns[target]] = guess
    return filled
