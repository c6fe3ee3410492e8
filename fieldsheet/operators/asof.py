"""As-of join: what was in force when each row happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 24 * 60 * 60 * 1_000_000


def join_in_force(rows: DataFrame, at: str, statements: DataFrame, stated_at: str, name: str) -> DataFrame:
    """Add ``name``: the whole latest statement made at or before each row's time ``at``, or NULL.

    ``statements`` has one row for each time ``stated_at``, and no NULL time. Each statement
    is listed on every day on which it is in force for a while, and rows look theirs up by day. So
    the join has an equal key that spreads the rows, however few statements there are,
    and no row meets statements of another day. All rows are kept, those without a time too.
    """
    day = lambda micros: F.floor(micros / DAY_US)
    last = rows.agg(F.max(F.unix_micros(at))).first()[0] or 0
    state = F.struct(*statements.columns)
    start, end = F.unix_micros(F.col(f"{name}.{stated_at}")), F.lead(F.unix_micros(F.col(f"{name}.{stated_at}")))
    spans = statements.select(state.alias(name)).select(
        name, start.alias("_start"), end.over(Window.orderBy(f"{name}.{stated_at}")).alias("_end")
    )
    last_day = day(F.least(F.coalesce(F.col("_end") - 1, F.lit(last)), F.lit(last)))
    listed = spans.where(day(F.col("_start")) <= last_day).select(
        "*", F.explode(F.sequence(day(F.col("_start")), last_day)).alias("_day")
    )
    micros = F.unix_micros(F.col(at))
    keyed = rows.withColumn("_day", day(micros)).withColumn("_micros", micros)
    valid = (keyed["_day"] == listed["_day"]) & (F.col("_micros") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("_micros") < F.col("_end")))
    return keyed.join(listed, valid, "left").select(*[keyed[c] for c in rows.columns], name)
