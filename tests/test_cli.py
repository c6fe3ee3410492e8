"""The command-line runner lists every job and writes one job's result."""

from __future__ import annotations

import os

from fieldsheet.__main__ import jobs, main


def test_runner_lists_the_jobs():
    names = jobs()
    assert {"measurement_cleaning", "species_classifier_evaluation", "text_line_counts"} <= set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_runner_writes_a_job_result(spark, sf_dir, tmp_path):
    small = sf_dir.replace("sf0.01", "sf0.001")
    out = str(tmp_path / "summary")
    main(["species_sex_mass_summary", small, out])
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() > 0
