"""Every job stated in DuckDB SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from fieldsheet.plans import drift, inventory, manifest, measurements, modelling, name_correction, quarantine, sheet_quality, text
from tests.conftest import assert_same_rows

CASES = [
    (manifest.passenger_exploration, manifest.EXPLORATION_REPORT_SQL),
    (measurements.measurement_cleaning, measurements.MEASUREMENT_CLEANING_SQL),
    (measurements.measurement_profile_report, measurements.MEASUREMENT_PROFILE_REPORT_SQL),
    (text.text_line_counts, text.TEXT_LINE_COUNTS_SQL),
    (measurements.species_sex_mass_summary, measurements.SPECIES_SEX_MASS_SUMMARY_SQL),
    (text.shared_scan_counts, text.SHARED_SCAN_COUNTS_SQL),
    (manifest.age_and_sex, manifest.AGE_AND_SEX_SQL),
    (measurements.without_observer_columns, measurements.WITHOUT_OBSERVER_COLUMNS_SQL),
    (measurements.renamed_label_columns, measurements.RENAMED_LABEL_COLUMNS_SQL),
    (manifest.integer_ages, manifest.INTEGER_AGES_SQL),
    (manifest.decimal_fares, manifest.DECIMAL_FARES_SQL),
    (measurements.cast_measurement_floats, measurements.CAST_MEASUREMENT_FLOATS_SQL),
    (manifest.survival_labels, manifest.SURVIVAL_LABELS_SQL),
    (manifest.passengers_under_20, manifest.PASSENGERS_UNDER_20_SQL),
    (manifest.under_20_by_code, manifest.UNDER_20_BY_CODE_SQL),
    (measurements.text_column_gaps, measurements.TEXT_COLUMN_GAPS_SQL),
    (text.lines_with_pair, text.LINES_WITH_PAIR_SQL),
    (inventory.raw_table_row_counts, inventory.RAW_TABLE_ROW_COUNTS_SQL),
    (manifest.class_values, manifest.CLASS_VALUES_SQL),
    (manifest.family_size_cardinality, manifest.FAMILY_SIZE_CARDINALITY_SQL),
    (measurements.category_cardinality, measurements.CATEGORY_CARDINALITY_SQL),
    (measurements.island_value_counts, measurements.ISLAND_VALUE_COUNTS_SQL),
    (manifest.under_20_survival_counts, manifest.UNDER_20_SURVIVAL_COUNTS_SQL),
    (measurements.describe_cast_measurements, measurements.DESCRIBE_CAST_MEASUREMENTS_SQL),
    (measurements.cast_measurement_nulls, measurements.CAST_MEASUREMENT_NULLS_SQL),
    (measurements.category_modes, measurements.CATEGORY_MODES_SQL),
    (measurements.species_by_frequency, measurements.SPECIES_BY_FREQUENCY_SQL),
    (measurements.most_frequent_sex, measurements.MOST_FREQUENT_SEX_SQL),
    (measurements.sheet_constant_fill, measurements.SHEET_CONSTANT_FILL_SQL),
    (measurements.mean_fill, measurements.MEAN_FILL_SQL),
    (measurements.sex_sentinels_marked, measurements.SEX_SENTINELS_MARKED_SQL),
    (measurements.category_mode_repair, measurements.CATEGORY_MODE_REPAIR_SQL),
    (modelling.category_dictionaries, modelling.CATEGORY_DICTIONARIES_SQL),
    (modelling.measurement_vectors, modelling.MEASUREMENT_VECTORS_SQL),
    (modelling.six_slot_vectors, modelling.SIX_SLOT_VECTORS_SQL),
    (modelling.measurement_scaler, modelling.MEASUREMENT_SCALER_SQL),
    (modelling.scaled_measurements, modelling.SCALED_MEASUREMENTS_SQL),
    (modelling.labeled_scaled, modelling.LABELED_SCALED_SQL),
    (modelling.labeled_raw, modelling.LABELED_RAW_SQL),
    (modelling.split_sides, modelling.SPLIT_SIDES_SQL),
    (manifest.survival_by_class_and_sex, manifest.SURVIVAL_BY_CLASS_AND_SEX_SQL),
    (measurements.sentinel_audit, measurements.SENTINEL_AUDIT_SQL),
    (measurements.repaired_value_counts, measurements.REPAIRED_VALUE_COUNTS_SQL),
    (manifest.manifest_profile, manifest.MANIFEST_PROFILE_SQL),
    (manifest.manifest_summary, manifest.MANIFEST_SUMMARY_SQL),
    (measurements.repaired_describe_summary, measurements.REPAIRED_DESCRIBE_SUMMARY_SQL),
    (measurements.measurement_column_profile, measurements.MEASUREMENT_COLUMN_PROFILE_SQL),
    (measurements.repeat_audit, measurements.REPEAT_AUDIT_SQL),
    (sheet_quality.late_row_profile, sheet_quality.LATE_ROW_PROFILE_SQL),
    (sheet_quality.measurement_outlier_counts, sheet_quality.MEASUREMENT_OUTLIER_COUNTS_SQL),
    (sheet_quality.observer_bias_report, sheet_quality.OBSERVER_BIAS_REPORT_SQL),
    (text.word_counts, text.WORD_COUNTS_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (quarantine.measurement_quarantine, quarantine.MEASUREMENT_QUARANTINE_SQL),
    (name_correction.category_name_correction, name_correction.CATEGORY_NAME_CORRECTION_SQL),
    (drift.measurement_drift_report, drift.MEASUREMENT_DRIFT_REPORT_SQL),
    (drift.species_size_report, drift.SPECIES_SIZE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
