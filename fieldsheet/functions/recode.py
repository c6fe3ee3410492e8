"""Two-way recodes of code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_int
from fieldsheet.functions.names import as_col


def recode_zero(code: Column | str, zero_label: str, other_label: str) -> Column:
    """``zero_label`` where the code reads as integer 0, else ``other_label``.

    NULL, '' and junk are "else": the comparison is on the safe integer cast, so
    it never fails and never reads NULL as 0.
    """
    return F.when(parse_int(as_col(code)) == 0, F.lit(zero_label)).otherwise(F.lit(other_label))
