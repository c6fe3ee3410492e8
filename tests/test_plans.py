"""Plan checks: no Python rows in the hot path, pushdown and pruning reach the scan."""

from __future__ import annotations

from fieldsheet.plans import manifest, measurements, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_udfs(spark, sf_dir):
    for job in [
        measurements.measurement_cleaning,
        measurements.measurement_profile_report,
        manifest.passenger_exploration,
        manifest.manifest_profile,
        text.text_line_counts,
    ]:
        plan = _plan(job(spark, sf_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_projection_is_pruned_at_the_scan(spark, sf_dir):
    plan = _plan(manifest.survival_by_class_and_sex(spark, sf_dir))
    assert "ReadSchema: struct<survived:string,pclass:string,sex:string>" in plan


def test_filter_on_text_is_pushed_down(spark, sf_dir):
    df = manifest._raw(spark, sf_dir).filter("survived = '1'").select("passenger_id")
    assert "PushedFilters: [IsNotNull(survived), EqualTo(survived,1)]" in _plan(df)


def test_exploration_report_scans_the_manifest_once(spark, sf_dir):
    assert _plan(manifest.passenger_exploration(spark, sf_dir)).count("FileScan parquet") == 1


def test_line_counts_read_the_bodies_once_and_shuffle_one_row_per_task(spark, sf_dir):
    plan = _plan(text.text_line_counts(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange SinglePartition") == 1


def test_keywords_shuffle_neither_whole_texts_nor_widespread_words(spark, sf_dir, monkeypatch):
    written, materialize = {}, text.materialize

    def noted(df, name):
        written[name] = _plan(df)
        return materialize(df, name)

    monkeypatch.setattr(text, "materialize", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a vocabulary too large to send around
    try:
        plan = _plan(text.file_keywords(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in written["words-of-texts"]
    assert plan.count("SortMergeJoin") == 1 and "LeftAnti" in plan[plan.index("SortMergeJoin") :]
    assert plan.count("TakeOrderedAndProject(limit=10000") == plan.count("BroadcastExchange") == 2


def test_preview_returns_stored_rows(spark, sf_dir):
    preview = manifest.manifest_preview(spark, sf_dir)
    stored = spark.read.parquet(f"{sf_dir}/passenger_manifest.parquet")
    assert preview.count() == 20
    assert preview.exceptAll(stored).count() == 0


def test_category_reports_read_no_measurements(spark, sf_dir):
    for job in (measurements.sentinel_audit, measurements.repaired_value_counts):
        plan = _plan(job(spark, sf_dir))
        assert "species" in plan and "body_mass_g" not in plan and "culmen" not in plan


def test_empty_manifest_reports_zeros(spark, sf_dir):
    empty = spark.read.parquet(f"{sf_dir}/passenger_manifest.parquet").limit(0)
    found = {(r["section"], r["n"]) for r in manifest.exploration_report(empty).collect()}
    assert found == {(section, 0) for section in manifest.SINGLE_NUMBERS}
