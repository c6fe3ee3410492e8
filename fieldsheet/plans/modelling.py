"""The modelling job: from cleaned measurement sheets to an evaluated species classifier.

Usable rows are cleaned rows whose species, island, sex and four measurements are
all present. Category dictionaries are learnt on usable rows; rows are split 80/20
by a hash of their sample number, so copies of a sample stay on one side and the
split does not depend on partitioning. The classifier is a scaler feeding
multinomial logistic regression, fitted on training rows only. The training rows
are written once as a table in the shared checkpoint directory before fitting, which
cuts the lineage of the cleaning steps: the optimiser's many passes, the test rows
and any lost executor read that table instead of recomputing the repair.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.operators import classification, evaluation, features, splitting
from fieldsheet.plans import sqltext as _q
from fieldsheet.operators.repair import MeanFill, ModeRepair
from fieldsheet.plans.measurements import (
    CATEGORY_COLUMNS,
    MEASUREMENT_COLUMNS,
    MeasurementRepair,
    cast_measurements,
    fit_measurement_repair,
)
from fieldsheet.session import materialize, scratch_path
from fieldsheet.sources.tables import MEASUREMENTS, read_table

SPLIT_SEED = 12345
TEST_FRACTION = 0.2
INDEX_COLUMNS = ["label", "island_index", "sex_index"]
# Slot order of the unscaled training features.
RAW_SLOTS = ["island_index", *MEASUREMENT_COLUMNS, "sex_index"]
MISSING_SPECIES = ("NA", ".")


@dataclass(frozen=True)
class SpeciesData:
    """The cleaned measurements and what was fitted on them."""

    cast: DataFrame
    repair: MeasurementRepair
    cleaned: DataFrame
    usable: DataFrame
    indexer: features.CategoryIndex

    @property
    def species_labels(self) -> list[str]:
        return self.indexer.labels["species"]


def usable_rows(cleaned: DataFrame, repair: MeasurementRepair | None = None) -> DataFrame:
    """Cleaned rows with every category and measurement present.

    With the fitted ``repair``, a measurement that has a fill value cannot be NULL
    after cleaning, so only the other columns are tested. This keeps the parsing
    of the measurement text out of the filter, which Spark pushes below the
    cleaning projection and would otherwise evaluate there a second time.
    """
    filled = {c for c, v in repair.means.values.items() if v is not None} if repair else set()
    checked = CATEGORY_COLUMNS + [c for c in MEASUREMENT_COLUMNS if c not in filled]
    return cleaned.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in checked]))


def prepare(raw: DataFrame) -> SpeciesData:
    """Cast and repair the raw sheets, keep usable rows and learn the dictionaries."""
    cast = cast_measurements(raw)
    repair = fit_measurement_repair(cast)
    cleaned = repair.transform(cast)
    usable = usable_rows(cleaned, repair)
    indexer = features.fit_category_index(usable, CATEGORY_COLUMNS, output_cols=INDEX_COLUMNS)
    return SpeciesData(cast, repair, cleaned, usable, indexer)


def labeled_raw_rows(data: SpeciesData) -> DataFrame:
    """``sample_id, label, features`` with unscaled slots [island, four measurements, sex]."""
    indexed = data.indexer.transform(data.usable)
    return features.assemble(indexed, RAW_SLOTS, "features").select("sample_id", "label", "features")


def _measurement_vectors(data: SpeciesData) -> DataFrame:
    indexed = data.indexer.transform(data.usable)
    return features.assemble(indexed, MEASUREMENT_COLUMNS, "measurements")


@dataclass(frozen=True)
class SpeciesScorer:
    """Everything needed to score new sheets: repair values, dictionaries, scaler and
    classifier. It can be saved after a batch fit and loaded by a streaming job."""

    repair: MeasurementRepair
    indexer: features.CategoryIndex
    model: PipelineModel

    @property
    def species_labels(self) -> list[str]:
        return self.indexer.labels["species"]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorer under ``path`` (any filesystem Spark can write)."""
        state = {
            "means": self.repair.means.values,
            "modes": self.repair.modes.modes,
            "sentinels": list(self.repair.modes.sentinels),
            "labels": self.indexer.labels,
            "output_cols": self.indexer.output_cols,
        }
        spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(f"{path}/state")
        self.model.save(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> SpeciesScorer:
        state = json.loads(spark.read.text(f"{path}/state").first()["value"])
        repair = MeasurementRepair(MeanFill(state["means"]), ModeRepair(state["modes"], tuple(state["sentinels"])))
        indexer = features.CategoryIndex(state["labels"], state["output_cols"])
        return SpeciesScorer(repair, indexer, PipelineModel.load(f"{path}/model"))


@dataclass(frozen=True)
class TrainedClassifier:
    """A fitted scaler and classifier with the split rows they were fitted and tested on."""

    data: SpeciesData
    labeled: DataFrame
    model: PipelineModel

    @property
    def train(self) -> DataFrame:
        return self.labeled.filter(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.labeled.filter(F.col("is_test")).drop("is_test")

    @property
    def logistic(self):
        return self.model.stages[-1]

    @property
    def scaler(self):
        return self.model.stages[0]

    @property
    def scorer(self) -> SpeciesScorer:
        return SpeciesScorer(self.data.repair, self.data.indexer, self.model)


def split_labeled(data: SpeciesData) -> DataFrame:
    """The unscaled training table with each row's side of the split, written once
    as a table under the checkpoint directory."""
    flag = splitting.is_test_row("sample_id", SPLIT_SEED, TEST_FRACTION)
    return materialize(labeled_raw_rows(data).withColumn("is_test", flag), "split-training-rows")


def train_classifier(raw: DataFrame) -> TrainedClassifier:
    """Clean, index, split, then fit scaler and classifier on the training rows."""
    data = prepare(raw)
    labeled = split_labeled(data)
    model = classification.fit_scaled_classifier(labeled.filter(~F.col("is_test")).drop("is_test"))
    return TrainedClassifier(data, labeled, model)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MEASUREMENTS)


def _scored_test(trained: TrainedClassifier) -> DataFrame:
    return trained.model.transform(trained.test)


# ---------------------------------------------------------------- jobs


def category_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learnt dictionaries of species, island and sex as ``(column_name, value, index)``."""
    cast = cast_measurements(_raw(spark, tables_dir))
    repair = fit_measurement_repair(cast)
    return features.rank_categories(usable_rows(repair.transform(cast), repair), CATEGORY_COLUMNS)


def measurement_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows as ``sample_id`` and the four measurements packed into one vector."""
    vectors = _measurement_vectors(prepare(_raw(spark, tables_dir)))
    return vectors.select("sample_id", features.as_array("measurements").alias("features"))


def six_slot_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with the measurement vector flattened together with island and sex indices."""
    vectors = _measurement_vectors(prepare(_raw(spark, tables_dir)))
    joined = features.assemble(vectors, ["measurements", "island_index", "sex_index"], "features")
    return joined.select("sample_id", features.as_array("features").alias("features"))


def measurement_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each measurement slot over usable rows."""
    vectors = _measurement_vectors(prepare(_raw(spark, tables_dir)))
    return features.scaler_table(spark, features.fit_scaler(vectors, "measurements", "scaled"))


def _scaled(data: SpeciesData) -> DataFrame:
    vectors = _measurement_vectors(data)
    return features.fit_scaler(vectors, "measurements", "scaled").transform(vectors)


def scaled_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with each measurement standardised by the fitted scaler."""
    scaled = _scaled(prepare(_raw(spark, tables_dir)))
    return scaled.select("sample_id", features.as_array("scaled").alias("scaled"))


def _labeled_scaled(data: SpeciesData) -> DataFrame:
    joined = features.assemble(_scaled(data), ["scaled", "island_index", "sex_index"], "features")
    return joined.select("label", "features")


def labeled_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table: label, [four standardised measurements, island index, sex index]."""
    labeled = _labeled_scaled(prepare(_raw(spark, tables_dir)))
    return labeled.select("label", features.as_array("features").alias("features"))


def labeled_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table with unscaled slots [island index, four measurements, sex index]."""
    labeled = labeled_raw_rows(prepare(_raw(spark, tables_dir)))
    return labeled.select("sample_id", "label", features.as_array("features").alias("features"))


def split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's sample_id with its side of the 80/20 split."""
    raw = _raw(spark, tables_dir)
    return raw.select("sample_id", splitting.is_test_row("sample_id", SPLIT_SEED, TEST_FRACTION).alias("is_test"))


def unkeyed_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unscaled training table split 80/20 at random (seed 12345), with its side.

    The table is written once first: both sides then read the same rows in the same
    partitions, which keeps them disjoint and complete.
    """
    labeled = materialize(labeled_raw(spark, tables_dir).drop("sample_id"), "unkeyed-split-rows")
    train, test = splitting.random_split(labeled, (0.8, 0.2), SPLIT_SEED)
    return train.withColumn("is_test", F.lit(False)).unionByName(test.withColumn("is_test", F.lit(True)))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on the scaled training table of all usable rows."""
    data = prepare(_raw(spark, tables_dir))
    labeled = materialize(_labeled_scaled(data), "scaled-training-rows")
    return classification.coefficient_table(spark, classification.fit_logistic(labeled))


def scaled_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler and classifier fitted together on training rows, with the scaler's values."""
    trained = train_classifier(_raw(spark, tables_dir))
    mean, std = trained.scaler.mean.toArray(), trained.scaler.std.toArray()
    rows = [
        (k, j, b, None if j < 0 else float(mean[j]), None if j < 0 else float(std[j]))
        for k, j, b in classification.coefficient_rows(trained.logistic)
    ]
    return spark.createDataFrame(
        rows, "class_label double, slot int, coefficient double, scale_mean double, scale_std double"
    )


def held_out_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored: margins, class probabilities and the predicted class."""
    scored = _scored_test(train_classifier(_raw(spark, tables_dir)))
    return classification.scored_table(scored, ["sample_id", "label"])


def held_out_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prediction, label) of every scored test row."""
    return evaluation.prediction_label_pairs(_scored_test(train_classifier(_raw(spark, tables_dir))))


def held_out_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows per (label, prediction)."""
    pairs = evaluation.prediction_label_pairs(_scored_test(train_classifier(_raw(spark, tables_dir))))
    return evaluation.confusion_counts(pairs)


def held_out_weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted precision of the scored test rows."""
    pairs = evaluation.prediction_label_pairs(_scored_test(train_classifier(_raw(spark, tables_dir))))
    return evaluation.weighted_precision(pairs)


def unscaled_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on the unscaled six slots of the training rows."""
    labeled = split_labeled(prepare(_raw(spark, tables_dir)))
    model = classification.fit_logistic(labeled.filter(~F.col("is_test")))
    return classification.coefficient_table(spark, model)


def species_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: training, test and set-aside row counts, and held-out weighted precision."""
    raw = _raw(spark, tables_dir)
    trained = train_classifier(raw)
    sides = trained.labeled.agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")).first()
    n_rows = raw.count()
    pairs = evaluation.prediction_label_pairs(_scored_test(trained))
    precision = evaluation.weighted_precision(pairs).first()["weighted_precision"]
    return spark.createDataFrame(
        [(sides["train"], sides["test"], n_rows - sides["train"] - sides["test"], precision)],
        "n_train bigint, n_test bigint, n_set_aside bigint, weighted_precision double",
    )


def evaluate_species_classifier(spark: SparkSession, tables_dir: str, output_dir: str) -> list[str]:
    """The modelling job with all of its outputs written under ``output_dir``:
    ``dictionaries``, the saved ``scorer`` (repair values, dictionaries, scaler and
    classifier), the ``scored_test`` rows and the one-row ``evaluation``."""
    raw = _raw(spark, tables_dir)
    trained = train_classifier(raw)
    out = output_dir.rstrip("/")
    trained.data.indexer.table(spark).write.parquet(f"{out}/dictionaries")
    trained.scorer.save(spark, f"{out}/scorer")
    scored = classification.scored_table(_scored_test(trained), ["sample_id", "label"])
    scored.write.parquet(f"{out}/scored_test")
    scored = spark.read.parquet(f"{out}/scored_test")
    sides = trained.labeled.agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")).first()
    precision = evaluation.weighted_precision(scored.select("prediction", "label")).first()["weighted_precision"]
    spark.createDataFrame(
        [(sides["train"], sides["test"], raw.count() - sides["train"] - sides["test"], precision)],
        "n_train bigint, n_test bigint, n_set_aside bigint, weighted_precision double",
    ).write.parquet(f"{out}/evaluation")
    return [f"{out}/{name}" for name in ("dictionaries", "scorer", "scored_test", "evaluation")]


def score_unlabeled(raw: DataFrame, scorer: SpeciesScorer | TrainedClassifier) -> DataFrame:
    """Predict the species of rows whose raw species is NULL, 'NA' or '.'.

    Island, sex and measurements are repaired with the fitted repair and indexed
    with the learnt dictionaries; rows with a NULL or unseen island or sex are left
    out. Columns ``sample_id, predicted_species, probability``. Works on batch and
    streaming DataFrames alike.
    """
    if isinstance(scorer, TrainedClassifier):
        scorer = scorer.scorer
    missing = raw.filter(F.col("species").isNull() | F.col("species").isin(list(MISSING_SPECIES)))
    repaired = scorer.repair.transform(cast_measurements(missing))
    indexed = scorer.indexer.transform(repaired, ["island", "sex"], handle_invalid="skip")
    vectors = features.assemble(indexed, RAW_SLOTS, "features", handle_invalid="skip")
    scored = scorer.model.transform(vectors)
    named = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=scorer.species_labels)
    return named.transform(scored).select(
        "sample_id",
        "predicted_species",
        F.element_at(features.as_array("probability"), F.col("prediction").cast("int") + 1).alias("probability"),
    )


def write_unlabeled_predictions(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Score rows without a species and write the predictions as a parquet table."""
    raw = _raw(spark, tables_dir)
    score_unlabeled(raw, train_classifier(raw)).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def unlabeled_species_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted species of rows without one, written to a new table under the checkpoint directory."""
    return write_unlabeled_predictions(spark, tables_dir, scratch_path(spark, "unlabeled-predictions"))


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

_M = MEASUREMENT_COLUMNS
_USABLE = (
    f"SELECT * FROM ({_q.CLEANED_MEASUREMENTS}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORY_COLUMNS + _M)
)
_DICTIONARY = (
    f"WITH u AS ({_USABLE}), c AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM u GROUP BY {c}" for c in CATEGORY_COLUMNS)
    + ") SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) "
    "AS index FROM c"
)
_INDEXED = (
    f"WITH d AS ({_DICTIONARY}) SELECT u.*, ls.index AS label, li.index AS island_index, lx.index AS sex_index "
    f"FROM ({_USABLE}) u JOIN d ls ON ls.column_name = 'species' AND ls.value = u.species "
    "JOIN d li ON li.column_name = 'island' AND li.value = u.island "
    "JOIN d lx ON lx.column_name = 'sex' AND lx.value = u.sex"
)
_Z = ", ".join(
    f"CASE WHEN coalesce(stddev_samp(CAST({m} AS DOUBLE)) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE (CAST({m} AS DOUBLE) - avg(CAST({m} AS DOUBLE)) OVER ()) / stddev_samp(CAST({m} AS DOUBLE)) OVER () END"
    for m in _M
)

CATEGORY_DICTIONARIES_SQL = _DICTIONARY

MEASUREMENT_VECTORS_SQL = (
    f"SELECT sample_id, [{', '.join(f'CAST({m} AS DOUBLE)' for m in _M)}] AS features FROM ({_USABLE})"
)

SIX_SLOT_VECTORS_SQL = (
    f"SELECT sample_id, [{', '.join(f'CAST({m} AS DOUBLE)' for m in _M)}, island_index, sex_index] AS features "
    f"FROM ({_INDEXED})"
)

MEASUREMENT_SCALER_SQL = " UNION ALL ".join(
    f"SELECT {i} AS slot, avg(CAST({m} AS DOUBLE)) AS mean, coalesce(stddev_samp(CAST({m} AS DOUBLE)), 0) AS std "
    f"FROM ({_USABLE})"
    for i, m in enumerate(_M)
)

SCALED_MEASUREMENTS_SQL = f"SELECT sample_id, [{_Z}] AS scaled FROM ({_USABLE})"

LABELED_SCALED_SQL = f"SELECT label, [{_Z}, island_index, sex_index] AS features FROM ({_INDEXED})"

LABELED_RAW_SQL = (
    f"SELECT sample_id, label, [island_index, {', '.join(f'CAST({m} AS DOUBLE)' for m in _M)}, sex_index] AS features "
    f"FROM ({_INDEXED})"
)

SPLIT_SIDES_SQL = (
    "SELECT sample_id, CAST('0x' || substr(md5('12345:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80 "
    "AS is_test FROM bird_measurements"
)
