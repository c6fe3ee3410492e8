"""DuckDB SQL pieces that state what the jobs return; tests compare the jobs with it.

The same casting rules as ``fieldsheet.functions.casting``, written for DuckDB.
"""

from __future__ import annotations

# A decimal literal and the special floating-point words, as in the casting module.
DECIMAL_TEXT = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_TEXT = "nan|[+-]?infinity"


def double_of(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_TEXT}') "
        f"OR regexp_full_match(lower(trim({x})), '{SPECIAL_TEXT}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def float_of(x: str) -> str:
    return f"CAST({double_of(x)} AS FLOAT)"


def int_of(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_TEXT}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DOUBLE)) AS INTEGER) END)"
    )


def mode_of(table: str, col: str, sentinels=("NA", ".")) -> str:
    """Most frequent non-NULL, non-sentinel value; ties to the smallest."""
    s = ", ".join(f"'{v}'" for v in sentinels)
    return (
        f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({s}) "
        f"GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"
    )


MEASUREMENTS = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
CATEGORIES = ["species", "island", "sex"]

# The cast measurement table.
CAST_MEASUREMENTS = (
    "SELECT sample_id, species, island, "
    + ", ".join(f"{float_of(m)} AS {m}" for m in MEASUREMENTS)
    + ", sex, observed_at, loaded_at, observer, remarks FROM bird_measurements"
)

# The cleaned measurement table: mean-filled measurements, mode-repaired categories.
CLEANED_MEASUREMENTS = (
    f"WITH cast_rows AS ({CAST_MEASUREMENTS}), "
    "fills AS (SELECT "
    + ", ".join(
        f"CAST(round(avg(CASE WHEN NOT isnan({m}) THEN {m} END), 3) AS FLOAT) AS {m}" for m in MEASUREMENTS
    )
    + " FROM cast_rows), modes AS (SELECT "
    + ", ".join(f"{mode_of('cast_rows', c)} AS {c}" for c in CATEGORIES)
    + ") SELECT sample_id, "
    + ", ".join(
        f"CASE WHEN {c} IN ('NA', '.') AND (SELECT {c} FROM modes) IS NOT NULL "
        f"THEN (SELECT {c} FROM modes) ELSE {c} END AS {c}"
        for c in ["species", "island"]
    )
    + ", "
    + ", ".join(
        f"CASE WHEN ({m} IS NULL OR isnan({m})) AND (SELECT {m} FROM fills) IS NOT NULL "
        f"THEN (SELECT {m} FROM fills) ELSE {m} END AS {m}"
        for m in MEASUREMENTS
    )
    + ", CASE WHEN sex IN ('NA', '.') AND (SELECT sex FROM modes) IS NOT NULL "
    "THEN (SELECT sex FROM modes) ELSE sex END AS sex, observed_at, loaded_at, observer, remarks FROM cast_rows"
)
