"""Delimited extract files, checked against Python's csv module line by line."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from bomflow.schemas import EXTRACT_COLUMNS
from bomflow.sources.delimited import lines_from_files, parse_extract_lines, quarantined_lines, scan_csv


def brute_force(lines):
    """(parsed rows, quarantined keys) by the file rules, with csv.reader splitting each line."""
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text))
    parsed, bad = {}, set()
    for f, rows in by_file.items():
        rows.sort()
        clean = {n: t.removeprefix("﻿").removesuffix("\r") for n, t in rows}
        header = clean.get(1)
        names = next(csv.reader(io.StringIO(header), delimiter=";")) if header is not None else None
        for n, t in clean.items():
            if n == 1 or t == "" or t == header:
                continue
            fields = next(csv.reader(io.StringIO(t), delimiter=";"))
            if names is None or len(fields) != len(names):
                bad.add((f, n))
                continue
            value = dict(zip(names, fields))
            row = tuple(value.get(c) for c in EXTRACT_COLUMNS)
            parsed[(f, n)] = tuple(None if (c == "physical_instance_path" and v == "") else v for c, v in zip(EXTRACT_COLUMNS, row))
    return parsed, bad


def test_parse_matches_csv_module(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    raw = [(r[0], r[1], r[2]) for r in lines.collect()]
    want_rows, want_bad = brute_force(raw)
    got = {(r[0], r[1]): tuple(r[2:]) for r in parse_extract_lines(lines).collect()}
    assert got == want_rows
    got_bad = {(r[0], r[1]) for r in quarantined_lines(lines).collect()}
    assert got_bad == want_bad
    # Every line is a header, skipped, parsed or quarantined, exactly once.
    headers = {(f, n) for f, n, _ in raw if n == 1}
    assert not (set(got) & got_bad) and not (set(got) & headers)


def test_odd_lines(spark):
    # Made-up lines for the test: a byte-order mark, carriage returns, quotes, a repeated header, short lines.
    header = ";".join(reversed(EXTRACT_COLUMNS))
    values = [f"v{i}" for i in range(24)]
    values[0] = '"quoted;with ""inner"" quotes"'
    values[23] = ""  # physical_instance_path is last in this header, and blank
    good = ";".join(values)
    lines = [
        ("f.csv", 1, "﻿" + header + "\r"),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, header),
        ("f.csv", 5, "a;b;c"),
        ("f.csv", 6, good),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in parse_extract_lines(df).collect()}
    assert sorted(rows) == [2, 6]
    assert rows[2]["timestamp_extraction"] == 'quoted;with "inner" quotes'
    assert rows[2]["physical_instance_path"] is None and rows[2]["body_name"] == "v1"
    bad = quarantined_lines(df).collect()
    assert [(r["line_no"], r["n_fields"], r["expected_fields"]) for r in bad] == [(5, 3, 24)]


def test_files_on_disk_round_trip(spark, scratch):
    # Made-up file content for the test.
    header = ";".join(EXTRACT_COLUMNS)
    row = ";".join(["p/q"] + [f"c{i}" for i in range(1, 24)])
    with open(f"{scratch}/one.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿" + header + "\r\n" + row + "\r\n\r\n")
    lines = lines_from_files(spark, scratch)
    assert sorted((r["file_name"], r["line_no"]) for r in lines.collect()) == [("one.csv", 1), ("one.csv", 2), ("one.csv", 3)]
    parsed = parse_extract_lines(lines).select("physical_instance_path", F.col("timestamp_extraction")).collect()
    assert [(r[0], r[1]) for r in parsed] == [("p/q", "c23")]


def test_scan_reads_long_fields_and_odd_names(spark, scratch):
    # Made-up files: the columns in two orders, blanks in a name, and a very long quoted field.
    long = 'a;""b""' * 20_000
    for name, columns in (("a b+c.csv", EXTRACT_COLUMNS), ("two.csv", EXTRACT_COLUMNS[::-1])):
        values = {c: f"{name}-{c}" for c in EXTRACT_COLUMNS} | {"refinst_e_localconfig": f'"{long}"'}
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(";".join(columns) + "\n" + ";".join(values[c] for c in columns) + "\ncut;short\n")
    rows = {r["physical_instance_path"].split("-")[0]: r for r in scan_csv(spark, scratch).collect()}
    assert rows.keys() == {"a b+c.csv", "two.csv"}
    for name, row in rows.items():
        assert row["refinst_e_localconfig"] == long.replace('""', '"')
        assert row["ref_id"] == f"{name}-ref_id" and row["timestamp_extraction"] == f"{name}-timestamp_extraction"
    assert {r.file_name for r in lines_from_files(spark, scratch).select("file_name").distinct().collect()} == rows.keys()
