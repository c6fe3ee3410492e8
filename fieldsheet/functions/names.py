"""Column references that survive dots, spaces and backticks in names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_ref(name: str) -> Column:
    """Reference a top-level column by its exact name (``a.b`` is one column)."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_col(c: Column | str) -> Column:
    return col_ref(c) if isinstance(c, str) else c
