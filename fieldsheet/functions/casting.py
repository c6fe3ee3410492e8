"""Text to number without failing the job.

Spark's own string casts accept more than decimal text (``1d``, ``0x1p3``, ``inf``)
and, with ANSI mode on, throw on junk. These expressions accept exactly a decimal
literal after trimming spaces -- optional sign, digits with an optional fraction,
optional exponent -- and turn everything else into NULL, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsheet.functions.names import as_col

# A decimal literal: sign, digits and/or fraction, exponent ('41.5', '-1', '.5', '4.15e1').
# It ends in \z, since $ would also match before a final line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The special floating-point words a double may also be written as, in any case.
SPECIAL_TEXT = r"^(?i)(nan|[+-]?infinity)\z"


def parse_double(c: Column | str) -> Column:
    """Nearest double to the decimal text; 'NaN' and 'Infinity' as those values.

    NULL, '', 'NA', '41,5', 'n/a' and any other text give NULL.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_TEXT), t.try_cast("double"))


def parse_float(c: Column | str) -> Column:
    """:func:`parse_double` rounded to the nearest 32-bit float."""
    return parse_double(c).cast("float")


def parse_int(c: Column | str) -> Column:
    """Decimal text truncated toward zero ('0.75' -> 0, '-1.9' -> -1).

    NaN, infinities, junk and values outside the 32-bit range give NULL.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).try_cast("int")
