"""Embedding columns as matrices inside tasks, and hashes that put similar vectors side by side."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsheet.session import scratch_table

#: Whole-number components are held within this bound, so sums of 64 squares fit a long.
WHOLE_LIMIT = 1 << 27


def is_finite(vector: Column) -> Column:
    """True for a vector that is not NULL and holds neither NULL, NaN nor an infinity."""
    proper = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, proper), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component x, computed as double and held within ``WHOLE_LIMIT``."""
    held = lambda x: F.greatest(F.lit(-float(WHOLE_LIMIT)), F.least(F.lit(float(WHOLE_LIMIT)), x))
    return F.transform(vector, lambda x: F.floor(held(x.cast("double") * scale)).cast("int"))


def same_width(rows: DataFrame, vector: str) -> DataFrame:
    """Bring all vectors to the length of the longest; missing last components count as 0."""
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    kind = rows.schema[vector].dataType.elementType
    zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(width) - F.size(vector))
    return rows.withColumn(vector, F.when(F.size(vector) == width, F.col(vector)).otherwise(F.concat(vector, zeros)))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long arrays as one matrix with a row for each vector."""
    if len(column) == 0:
        return np.zeros((0, 0), kind)
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def side_of_planes(vector: Column | str, seed: int, bits: int = 48) -> Column:
    """``bits`` random hashes of each vector, concatenated into one number to sort by.

    Each hash tells on which side of a random plane through the origin the vector lies.
    Two vectors at angle a agree in one hash with probability 1 - a / pi, so similar
    vectors share long prefixes and lie near each other in this order.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes = None
        for batch in batches:
            if len(batch) == 0:
                yield pd.Series([], dtype="int64")
                continue
            x = np.stack(batch.to_numpy()).astype(np.float64)
            if planes is None:
                planes = np.random.default_rng(seed).standard_normal((x.shape[1], bits))
            yield pd.Series((x @ planes > 0) @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64)))

    return hashed(vector)


@contextmanager
def neighbour_blocks(rows: DataFrame, order: list[str], size: int, reach: int) -> Iterator[DataFrame]:
    """Sort ``rows`` and cut them into blocks of ``size``, for work on each row and its neighbours.

    Adds ``place``, the row's position from 0, ``block``, and ``ahead``, which marks the
    last ``reach`` rows of the block before, repeated so that each row meets all that
    stand up to ``reach`` places ahead of it. No block exceeds ``size + reach`` rows,
    however many are alike. The sorted table goes when the ``with`` block ends.
    """
    if reach > size:
        raise ValueError("reach must not exceed size")
    sorted_rows = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    with scratch_table(sorted_rows, "sorted-vectors") as written:
        part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
        counts = written.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        # a row for each partition of the sort
        before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
        placed = written.withColumn("_part", part).join(F.broadcast(before), "_part")
        placed = placed.withColumn("place", F.col("_before") + inside).drop("_part", "_before", "_at")
        own = F.struct((F.col("place") / size).cast("bigint").alias("block"), F.lit(False).alias("ahead"))
        late = F.struct((own["block"] + 1).alias("block"), F.lit(True).alias("ahead"))
        both = F.when(F.col("place") % size >= size - reach, F.array(own, late)).otherwise(F.array(own))
        yield placed.select("*", F.inline(both))
