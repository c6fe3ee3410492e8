"""Quarantine, name correction, drift, sizes, gap estimates, histories and sessions on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from fieldsheet.operators.asof import join_in_force
from fieldsheet.operators.gaussian import expected_values, fit_normal, gap_patterns
from fieldsheet.plans import drift, gap_estimates, name_correction, quarantine, text
from fieldsheet.plans.measurements import MEASUREMENT_COLUMNS
from fieldsheet.streaming.samples import version_history
from fieldsheet.streaming.sessions import merge_sessions, partial_sessions

START = datetime(2020, 1, 1)
SHEET = (
    "sample_id bigint, species string, island string, culmen_length_mm string, culmen_depth_mm string, flipper_length_mm string, "
    "body_mass_g string, sex string, observed_at timestamp, loaded_at timestamp, observer string, remarks string"
)


def sheets(spark, rows):
    """Rows given as dictionaries; other columns are NULL."""
    names = [c.split()[0] for c in SHEET.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SHEET)


def test_join_finds_what_was_in_force(spark):
    rng = np.random.default_rng(4)
    hours = sorted(rng.choice(24 * 40, 25, replace=False).tolist())  # several statements on some days, none on others
    stated = [START + timedelta(hours=h) for h in hours]
    times = [None, START - timedelta(days=3), *stated[:5], *[START + timedelta(minutes=int(m)) for m in rng.integers(0, 60 * 24 * 60, 200)]]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, at timestamp")
    statements = spark.createDataFrame(list(enumerate(stated)), "number int, since timestamp")
    found = {r["i"]: r["s"] and r["s"]["number"] for r in join_in_force(rows, "at", statements, "since", "s").collect()}
    want = {i: max((k for k, s in enumerate(stated) if t and s <= t), default=None) for i, t in enumerate(times)}
    assert found == want


def test_quarantine_judges_by_the_range_of_its_time(spark, tmp_path):
    day = lambda n: START + timedelta(days=n)
    ranges = spark.createDataFrame(
        [(1, "body_mass_g", 100, 500, day(0)), (2, "body_mass_g", 100, 900, day(10)), (3, "body_mass_g", 100, 800, day(10))],
        "range_id bigint, measurement string, lowest int, highest int, stated_at timestamp",
    )
    rows = [(1, "600", day(1)), (2, "600", day(11)), (3, "850", day(11)), (4, "9999", None), (5, "500", day(2)), (6, "9999", day(-1)), (7, "NaN", day(1))]
    table = sheets(spark, [{"sample_id": i, "body_mass_g": m, "observed_at": t, "culmen_depth_mm": "Infinity"} for i, m, t in rows])
    found, kept, not_judged = map(spark.read.parquet, quarantine.quarantine_measurements(table, ranges, str(tmp_path)))
    assert sorted((r["sample_id"], r["range_id"], r["highest"]) for r in found.collect()) == [(1, 1, 500), (3, 3, 800)]
    assert kept.schema.simpleString() == table.schema.simpleString()
    assert {r["sample_id"]: r["body_mass_g"] for r in kept.collect()} == {i: None if i in (1, 3) else m for i, m, _ in rows}
    assert {r["column_name"]: r["n"] for r in not_judged.collect()} == {
        "culmen_length_mm": 0, "culmen_depth_mm": 7, "flipper_length_mm": 0, "body_mass_g": 2,
    }


def test_misspelt_names_are_merged_along_chains(spark, tmp_path):
    counts = {"Auklin": 300, "auklin ": 5, "AUKLN": 20, "aukn": 1, "Zed": 12, "zedd": 1, "Zad": 2, "NA": 40, "": 3, None: 4, " . ": 2}
    table = sheets(spark, [{"sample_id": 1, "species": s, "remarks": "as it was"} for s, n in counts.items() for _ in range(n)])
    corrections, corrected = map(spark.read.parquet, name_correction.write_corrected_sheets(table, str(tmp_path)))
    found = {r["value"]: (r["corrected"], r["n"]) for r in corrections.collect()}
    want = {"Auklin": "Auklin", "auklin ": "Auklin", "AUKLN": "Auklin", "aukn": "Auklin", "Zed": "Zed", "zedd": "Zed", "Zad": "Zad"}
    assert found == {v: (c, counts[v]) for v, c in want.items()}
    merged = {r["species"]: r["count"] for r in corrected.groupBy("species").count().collect()}
    assert merged == {"Auklin": 326, "Zed": 13, "Zad": 2, "NA": 40, "": 3, None: 4, " . ": 2}
    assert corrected.columns == table.columns and corrected.where("remarks != 'as it was'").count() == 0


def test_equal_months_do_not_drift_and_a_planted_change_does(spark):
    months = [datetime(2021, 1, 5), datetime(2021, 2, 5), datetime(2021, 4, 5)]
    rows = [{"sex": s, "body_mass_g": m, "observed_at": t} for t in months[:2] for s, m in (("F", "1"), ("M", "2"), (None, "3"))]
    rows += [{"sex": "F", "body_mass_g": "9", "observed_at": months[2]}, {"sex": "M", "observed_at": None}]
    found = {(r["column_name"], r["month"].month): (r["n"], r["drift"]) for r in drift.monthly_drift(sheets(spark, rows)).collect()}
    assert found["sex", 1] == found["body_mass_g", 1] == (3, None)
    assert found["sex", 2] == found["body_mass_g", 2] == (3, 0.0)
    assert found["sex", 4] == (1, pytest.approx(2 / 3)) and found["body_mass_g", 4] == (1, 1.0)
    assert not any(c == "flipper_length_mm" for c, _ in found)


def test_unusual_sizes_are_kept_with_their_sample(spark, tmp_path):
    masses = ["10", "11", "12", "13", "900", "n/a", "Infinity"]
    table = sheets(spark, [{"sample_id": i, "species": "Auklin", "body_mass_g": m} for i, m in enumerate(masses)])
    sizes, unusual = map(spark.read.parquet, drift.write_size_report(table, str(tmp_path)))
    assert [tuple(r) for r in sizes.collect()] == [("Auklin", "body_mass_g", 5, 12.0, 1.0, 1)]
    assert [r["sample_id"] for r in unusual.collect()] == [4]


def likeliest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same distribution by expectation-maximisation row by row."""
    mean, covariance = np.nanmean(x, axis=0), np.diag(np.nanvar(x, axis=0))
    for _ in range(3000):
        filled, left = x.copy(), np.zeros_like(covariance)
        for row in filled:
            lack = np.isnan(row)
            if lack.any():
                slopes = covariance[np.ix_(lack, ~lack)] @ np.linalg.inv(covariance[np.ix_(~lack, ~lack)])
                row[lack] = mean[lack] + slopes @ (row[~lack] - mean[~lack])
                left[np.ix_(lack, lack)] += covariance[np.ix_(lack, lack)] - slopes @ covariance[np.ix_(~lack, lack)]
        mean = filled.mean(axis=0)
        covariance = (filled - mean).T @ (filled - mean) / len(x) + left / len(x)
    return mean, covariance


def test_gap_model_equals_row_by_row_steps_and_beats_the_mean(spark):
    rng = np.random.default_rng(6)
    full = rng.multivariate_normal([10, 200, 4000], [[4, 9, 100], [9, 40, 300], [100, 300, 9000]], 150)
    x = np.where(rng.random(full.shape) < 0.25, np.nan, full)
    x = x[~np.isnan(x).all(axis=1)]
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in x] + [(None, None, None)] * 3
    table = spark.createDataFrame(rows, "a double, b double, c double")
    model = fit_normal(gap_patterns(table, ["a", "b", "c"]), ["a", "b", "c"])
    mean, covariance = likeliest(x)
    assert model.mean == pytest.approx(mean, rel=1e-7) and model.covariance == pytest.approx(covariance, rel=1e-6)
    filled = [tuple(r) for r in table.select(*[v.alias(c) for c, v in expected_values(model).items()]).collect()]
    assert filled[-1] == pytest.approx(tuple(mean), rel=1e-7)
    scaled = table.selectExpr("a / 25.4 AS a", "b", "c")
    other = fit_normal(gap_patterns(scaled, ["a", "b", "c"]), ["a", "b", "c"])
    assert other.mean * [25.4, 1, 1] == pytest.approx(model.mean, rel=1e-9)


def test_gap_estimates_keep_readings_and_fill_the_rest(spark):
    rng = np.random.default_rng(7)
    size = rng.normal(0, 1, 400)
    rows = [{"sample_id": i, "culmen_length_mm": f"{40 + 3 * s:.1f}", "body_mass_g": f"{4000 + 300 * s:.0f}"} for i, s in enumerate(size)]
    for i in range(50):
        rows[i]["body_mass_g"] = ["NA", "9999", None, "Infinity"][i % 4]
    found = {r["sample_id"]: r for r in gap_estimates.estimate_gaps(sheets(spark, rows), {"body_mass_g": (1000, 9000)}).collect()}
    assert len(found) == 400 and all(r["flipper_length_mm"] is None for r in found.values())
    assert all(found[i]["body_mass_g"] == float(rows[i]["body_mass_g"]) for i in range(50, 400))
    errors = [abs(found[i]["body_mass_g"] - (4000 + 300 * size[i])) for i in range(50)]
    assert max(errors) < 30
    nothing = gap_estimates.estimate_gaps(sheets(spark, [{"sample_id": 1}]), {}).collect()
    assert [tuple(r) for r in nothing] == [(1, *[None] * len(MEASUREMENT_COLUMNS))]


def test_history_is_the_same_for_any_batches(spark):
    schema = "sample_id bigint, species string, sex string, loaded_at int"
    batches = [[(1, "A", None, 1), (1, "A", None, 1), (2, None, "F", 7)], [(1, "B", None, 5), (1, "A", "M", 5)], [(1, "A", None, 3)]]
    want = [
        (1, "A", None, 1, 3, None), (1, "A", None, 3, 5, []), (1, "B", None, 5, None, ["species"]), (2, None, "F", 7, None, None),
    ]
    for order in permutations(batches):
        history = version_history(spark.createDataFrame([], schema))
        for batch in [*order, order[0]]:
            known = history.select("sample_id", "species", "sex", "loaded_at")
            history = version_history(known.unionByName(spark.createDataFrame(batch, schema)))
        assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[3])) == want


def test_late_rows_extend_and_join_sessions(spark):
    minute = lambda m: START + timedelta(minutes=m)
    batches = [[0, 10, 29, 100, 100, 130], [59, 88.9], [58.99]]  # 29 to 59 and 100 to 130 are exactly half an hour
    table = lambda minutes: sheets(spark, [{"observer": "o", "observed_at": minute(m)} for m in minutes])
    missing = sheets(spark, [{"observer": None, "observed_at": START}, {"observer": "o", "observed_at": None}])
    for order in permutations(batches):
        sessions = merge_sessions(partial_sessions(missing))
        for batch in order:
            sessions = merge_sessions(sessions.unionByName(partial_sessions(table(batch))))
        found = sorted((r["session_start"], r["session_end"], r["n"]) for r in sessions.collect())
        assert found == [(minute(0), minute(100), 8), (minute(130), minute(130), 1)]


def test_keywords_rank_rare_words_first(spark):
    bodies = [(1, "the gull gull cliff"), (2, "the owl\r\nthe"), (3, "the"), (4, "the owl b a")]
    found = text.keywords(spark.createDataFrame(bodies, "file_id int, body string"), most=2).collect()
    assert sorted((r["file_id"], r["rank"], r["word"], r["n"]) for r in found) == [
        (1, 1, "gull", 2), (1, 2, "cliff", 1), (2, 1, "owl", 1), (4, 1, "a", 1), (4, 2, "b", 1),
    ]


def plain_keywords(rows, most):
    """Keywords by definition: texts that share a key, or have none, count as one."""
    words = {}
    for key, body in rows:
        words.setdefault(key, Counter()).update(w for w in re.split("[ \t\n\r]+", body or "") if w)
    n_files = Counter(w for counted in words.values() for w in counted)
    found = []
    for key, counted in words.items():
        scores = [(-round(n * math.log(len(rows) / n_files[w]), 6), w, n) for w, n in counted.items() if n_files[w] < len(rows)]
        found += [(key, rank, w, n, pytest.approx(-s)) for rank, (s, w, n) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found, key=lambda r: (r[0] or 0, r[1]))


@pytest.mark.parametrize("widespread", [0, 2, 10_000])
@pytest.mark.parametrize("keys", [[1, 2, 3, 4, 5, 6, 7], [1, 2, 2, None, None, 1, 3]], ids=["different keys", "shared and missing keys"])
def test_keywords_equal_their_definition(spark, monkeypatch, keys, widespread):
    monkeypatch.setattr(text, "WIDESPREAD_WORDS", widespread)
    bodies = ["the gull gull\tcliff", " the owl\r\nthe ", "the", "the owl b a a", None, "", " \n"]
    rows = list(zip(keys, bodies, strict=True))
    found = text.keywords(spark.createDataFrame(rows, "file_id int, body string"), most=3).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0] or 0, r[1])) == plain_keywords(rows, 3)
