"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

from fieldsheet.streaming.counts import stream_line_counts, stream_null_counts, stream_species_counts
from fieldsheet.streaming.publish import finished_epochs, latest_snapshot


def test_line_counts_survive_a_restart(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    (source / "1.txt").write_bytes(b"ab\r\nb\n\nA")
    stream_line_counts(spark, str(source), out, ckpt).awaitTermination()
    first = {r["needle"]: (r["n_lines"], r["n_total"]) for r in latest_snapshot(spark, out).collect()}
    assert first == {"a": (1, 4), "b": (2, 4)}
    # The same text arriving again counts again; the earlier file is not re-read.
    (source / "2.txt").write_bytes(b"ab\r\nb\n\nA")
    (source / "3.txt").write_bytes(b"a\rcab")
    stream_line_counts(spark, str(source), out, ckpt).awaitTermination()
    second = {r["needle"]: (r["n_lines"], r["n_total"]) for r in latest_snapshot(spark, out).collect()}
    assert second == {"a": (4, 10), "b": (5, 10)}


def test_many_small_files_are_counted_in_one_batch_and_few_tasks(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for i in range(1200):
        (source / f"{i}.txt").write_bytes(b"ab\nb")
    out = str(tmp_path / "out")
    query = stream_line_counts(spark, str(source), out, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert finished_epochs(spark, out) == [0]
    status = spark.sparkContext.statusTracker()
    stages = {i for job in status.getJobIdsForGroup(str(query.runId)) for i in status.getJobInfo(job).stageIds}
    assert 0 < sum(found.numTasks for i in stages if (found := status.getStageInfo(i))) < 600
    assert {tuple(r) for r in latest_snapshot(spark, out).collect()} == {("a", 1200, 2400), ("b", 2400, 2400)}


def _sheets(spark, rows):
    return spark.createDataFrame(
        rows, "sample_id long, species string, island string, culmen_length_mm string, culmen_depth_mm string, "
        "flipper_length_mm string, body_mass_g string, sex string, loaded_at timestamp"
    )


def test_null_and_species_counts_survive_a_restart(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    # Made-up sheet lines: sentinels, blanks and a repeated row.
    batch1 = [(1, "Auklin", "A", "41.5", "NA", "181.0", "", "MALE", t), (1, "Auklin", "A", "41.5", "NA", "181.0", "", "MALE", t)]
    batch2 = [(2, None, None, "?", "17", None, "4000", ".", t), (3, "NA", "B", " 40 ", "18", "190", "3900", "FEMALE", t)]
    source = str(tmp_path / "sheets")
    _sheets(spark, batch1).coalesce(1).write.parquet(source)
    schema = _sheets(spark, batch1).schema
    out_n, ck_n = str(tmp_path / "nulls"), str(tmp_path / "nulls-ck")
    out_s, ck_s = str(tmp_path / "species"), str(tmp_path / "species-ck")
    stream_null_counts(spark, source, schema, out_n, ck_n, files_per_batch=1).awaitTermination()
    stream_species_counts(spark, source, schema, out_s, ck_s, files_per_batch=1).awaitTermination()
    _sheets(spark, batch2).coalesce(1).write.mode("append").parquet(source)
    stream_null_counts(spark, source, schema, out_n, ck_n, files_per_batch=1).awaitTermination()
    stream_species_counts(spark, source, schema, out_s, ck_s, files_per_batch=1).awaitTermination()
    nulls = {r["column_name"]: r["n_null"] for r in latest_snapshot(spark, out_n).collect()}
    assert nulls == {
        "sample_id": 0, "species": 1, "island": 1, "culmen_length_mm": 1, "culmen_depth_mm": 2,
        "flipper_length_mm": 1, "body_mass_g": 2, "sex": 0, "loaded_at": 0,
    }
    species = {r["species"]: r["n"] for r in latest_snapshot(spark, out_s).collect()}
    assert species == {"Auklin": 2, None: 1, "NA": 1}
