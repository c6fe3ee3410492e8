"""Column expressions: safe casts, missing-value predicates and recodes."""

from fieldsheet.functions.casting import parse_double, parse_float, parse_int
from fieldsheet.functions.names import as_col, col_ref
from fieldsheet.functions.predicates import is_blank, is_null_or_empty
from fieldsheet.functions.recode import recode_zero

__all__ = [
    "parse_double",
    "parse_float",
    "parse_int",
    "as_col",
    "col_ref",
    "is_blank",
    "is_null_or_empty",
    "recode_zero",
]
