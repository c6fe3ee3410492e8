"""Tables of samples kept up to date as measurement sheets arrive: latest versions, and all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsheet.functions.names import col_ref
from fieldsheet.streaming.publish import keep_table


def latest_versions(rows: DataFrame, key: str = "sample_id", loaded: str = "loaded_at") -> DataFrame:
    """One whole row per ``key``: the one loaded last.

    Of differing rows loaded at the same time the greatest stays, compared column by column
    with NULL lowest. The maximum is taken before the shuffle too, so a sample sent very
    often doesn't gather in one task.
    """
    newest = F.max(F.struct(col_ref(loaded).alias("_loaded"), F.struct(*map(col_ref, rows.columns)).alias("row")))
    return rows.groupBy(col_ref(key).alias("_key")).agg(newest.alias("newest")).select("newest.row.*")


def stream_current_samples(
    spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str, files_per_batch: int = 100
) -> StreamingQuery:
    """Apply each batch of arriving sheets to the current table, then stop when none is left.

    Batches should be large: each costs one pass over the current table.
    """

    def merge(batch: DataFrame, current: DataFrame | None) -> DataFrame:
        return latest_versions(current.unionByName(batch) if current else batch)

    sheets = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return keep_table(sheets, merge, output, checkpoint)


def version_history(rows: DataFrame, key: str = "sample_id", loaded: str = "loaded_at") -> DataFrame:
    """Every version of each ``key`` with ``valid_to`` and ``changed_columns``.

    A version is valid from its ``loaded`` time until the next version's, NULL for the
    latest. ``changed_columns`` names the columns whose value differs from the version
    before, NULL for the first. Exact repeats are one version; of differing rows loaded at
    the same time the greatest counts, as in :func:`latest_versions`.
    """
    whole = F.struct(*map(col_ref, rows.columns))
    versions = rows.groupBy(col_ref(key).alias("_key"), col_ref(loaded).alias("_loaded")).agg(F.max(whole).alias("row"))
    order = Window.partitionBy("_key").orderBy("_loaded")
    linked = versions.select("row", F.lead("_loaded").over(order).alias("valid_to"), F.lag("row").over(order).alias("_before"))
    value = lambda side, name: F.col(side).getField(name)
    changed = [
        F.when(~value("row", c).eqNullSafe(value("_before", c)), F.lit(c)) for c in rows.columns if c not in (key, loaded)
    ]
    names = F.when(F.col("_before").isNotNull(), F.filter(F.array(*changed), lambda c: c.isNotNull()))
    return linked.select("row.*", "valid_to", names.alias("changed_columns"))


def stream_sample_history(
    spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str, files_per_batch: int = 100
) -> StreamingQuery:
    """Add each batch of arriving sheets to the history of all samples, then stop when none is left.

    Late versions take their place between the others. A batch applied again changes nothing.
    """

    def merge(batch: DataFrame, history: DataFrame | None) -> DataFrame:
        return version_history(history.select(*map(col_ref, batch.columns)).unionByName(batch) if history else batch)

    sheets = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return keep_table(sheets, merge, output, checkpoint)


CURRENT_SAMPLES_SQL = (
    "SELECT * FROM bird_measurements QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC, "
    + ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ["species", "island", "culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
        + ["sex", "observed_at", "observer", "remarks"]
    )
    + ") = 1"
)

_COLUMNS = ["species", "island", "culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
_COLUMNS += ["sex", "observed_at", "observer", "remarks"]

SAMPLE_HISTORY_SQL = (
    "WITH v AS (SELECT * FROM bird_measurements QUALIFY row_number() OVER (PARTITION BY sample_id, loaded_at ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _COLUMNS)
    + ") = 1) SELECT *, lead(loaded_at) OVER w AS valid_to, CASE WHEN lag(loaded_at) OVER w IS NOT NULL THEN list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COLUMNS)
    + "], lambda c: c IS NOT NULL) END AS changed_columns FROM v WINDOW w AS (PARTITION BY sample_id ORDER BY loaded_at)"
)
