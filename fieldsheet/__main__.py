"""Run one job and write its result: ``spark-submit -m fieldsheet JOB TABLES_DIR OUTPUT``.

``JOB`` is a job function name from ``fieldsheet.plans`` (for example
``measurement_cleaning`` or ``species_classifier_evaluation``); ``--list`` prints
them. The result is written as parquet to ``OUTPUT`` (``--format`` for others).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fieldsheet.plans import (
    drift, gap_estimates, inventory, manifest, measurements, model_selection, modelling, name_correction, quarantine,
    sheet_quality, survival, text,
)


def jobs() -> dict:
    found = {}
    modules = (
        measurements, sheet_quality, quarantine, name_correction, drift, gap_estimates, manifest, modelling, model_selection,
        survival, text, inventory,
    )
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldsheet", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not (args.tables_dir and args.output):
        parser.error("give a listed JOB, TABLES_DIR and OUTPUT")
    spark = SparkSession.builder.appName(f"fieldsheet-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
