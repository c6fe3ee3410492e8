"""CSV and text readers keep text exactly and follow the line and field rules."""

from __future__ import annotations

import os

from fieldsheet.sources.csv import read_csv_text, write_csv
from fieldsheet.sources.text import bodies_to_lines, read_lines


def test_csv_reads_every_column_as_text(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('a,b/c d,e\n1,,NA\n2,"",.\n3\n4,5,6,7\n')
    df = read_csv_text(spark, str(path))
    assert df.columns == ["a", "b/c d", "e"]
    assert all(f.dataType.typeName() == "string" for f in df.schema.fields)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", None, "NA"), ("2", None, "."), ("3", None, None), ("4", "5", "6")]


def test_csv_round_trip_keeps_text_and_turns_empty_into_null(spark, tmp_path):
    # Made-up passenger rows with awkward text: commas, quotes, padding and a line break.
    rows = [
        (1, "Smith, Mr. John", " 1", "", None),
        (2, 'O"Brien, Mrs. "Kate"', "0", "NA", "3.5"),
        (3, "Élodie, Miss Anne\nSecond line", "1", " 7 ", "."),
    ]
    df = spark.createDataFrame(rows, "id long, name string, survived string, age string, fare string")
    out = str(tmp_path / "export")
    write_csv(df, out)
    back = read_csv_text(spark, out)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(
        tuple(None if v == "" else (str(v) if v is not None else None) for v in r) for r in rows
    )
    assert got == want


def test_text_lines_follow_lf_crlf_and_lone_cr(spark, tmp_path):
    directory = tmp_path / "files"
    directory.mkdir()
    bodies = {"a": b"l1\r\nl2\rl3\n\nl5", "b": b"", "c": b"x\n", "d": b"\n", "e": b"  \n\t\r\n"}
    for name, data in bodies.items():
        (directory / f"{name}.txt").write_bytes(data)
    from_files = sorted(r[0] for r in read_lines(spark, str(directory)).collect())
    table = spark.createDataFrame([(k, v.decode()) for k, v in bodies.items()] + [("n", None)], "file_id string, body string")
    from_table = sorted(r[0] for r in bodies_to_lines(table).collect())
    want = sorted(["l1", "l2", "l3", "", "l5", "x", "", "  ", "\t"])
    assert from_files == want
    assert from_table == want
    assert os.listdir(directory)


def test_quoted_empty_fields_stay_apart_from_missing_ones(spark, tmp_path):
    out = str(tmp_path / "export")
    rows = [("1", "", None), ("2", None, ""), ("3", "two\nlines", 'a "quote", and a comma')]
    write_csv(spark.createDataFrame(rows, "id string, a string, b string"), out)
    assert sorted(map(tuple, read_csv_text(spark, out, keep_empty=True).collect())) == rows
    assert sorted(map(tuple, read_csv_text(spark, out).collect()))[:2] == [("1", None, None), ("2", None, None)]
