"""Delivered flight files, their validation, and the stored flight tables."""

import os

import pytest
from pyspark.sql import functions as F

from aerolytics.plans import ingest, storage
from aerolytics.schemas import FLIGHT_COLUMNS, FLIGHT_COLUMN_NAMES
from aerolytics.sources.flight_files import read_flight_files
from aerolytics.streaming.files import refresh_top_airports

HEADER = ",".join(FLIGHT_COLUMN_NAMES)
GOOD = "2018,1,2,2,AA,12,N1,NOR,SOU,0635,0640,5,12,0652,100,95,80,500,812,4,820,816,-4,0,0,,,,,,"


def _line(**changes):
    fields = GOOD.split(",")
    for name, value in changes.items():
        fields[FLIGHT_COLUMN_NAMES.index(name)] = value
    return ",".join(fields)


# Lines made up for the test, one per edge case of a delivered file.
FILE_A = [
    "﻿" + HEADER,
    GOOD,
    "",
    _line(FLIGHT_NUMBER="12.0"),
    _line(TAIL_NUMBER='"N9,X"'),
    GOOD + ",extra,fields",
    "2018,1,2",
    _line(DEPARTURE_DELAY=" 7 "),
    "#" + "x" * 300,
    GOOD,
]
FILE_B = [HEADER + "\r", GOOD + "\r", "\r", _line(CANCELLED="unknown") + "\r", _line(YEAR="+2018") + "\r"]


def _python_fields(line):
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in out]


def _python_int(v):
    body = v[1:] if v[:1] in "+-" else v
    if not body.isdigit() or not body.isascii():
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def delivery(scratch):
    root = os.path.join(scratch, "delivery")
    _write(root, "2018/a.csv", FILE_A)
    _write(root, "2018/b.csv", FILE_B)
    return root


def expected_rows(name, lines):
    rows = {}
    for no, raw in enumerate(lines, start=1):
        line = raw[:-1] if raw.endswith("\r") else raw
        if no == 1 or line == "":
            continue
        fields = _python_fields(line)
        values = []
        for i, (col, kind) in enumerate(FLIGHT_COLUMNS):
            v = fields[i] if i < len(fields) else None
            v = None if v in (None, "") else v
            values.append(_python_int(v) if kind == "int" and v is not None else v)
        rows[(name, no)] = tuple(values)
    return rows


def test_reader_matches_line_by_line_parse(spark, delivery):
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in read_flight_files(spark, delivery).collect()}
    expected = {**expected_rows("2018/a.csv", FILE_A), **expected_rows("2018/b.csv", FILE_B)}
    assert got == expected


def test_refreshed_report_skips_any_first_line(spark, scratch):
    from aerolytics.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA

    airports = spark.createDataFrame([("NOR", "North"), ("SOU", "South")], AIRPORTS_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha")], AIRLINES_SCHEMA)
    root, base = os.path.join(scratch, "incoming"), os.path.join(scratch, "refresh")
    row = lambda origin, to: _line(AIRLINE="AA", FLIGHT_NUMBER="7", ORIGIN_AIRPORT=origin, DESTINATION_AIRPORT=to, CANCELLED="0")
    # made-up deliveries: the first line of each file is skipped, also where it holds a flight
    found = []
    for name, lines in (("a.csv", [row("NOR", "SOU"), row("NOR", "SOU"), HEADER, row("SOU", "NOR"), row("SOU", "NOR")]), ("x/b.csv", [HEADER] + [row("NOR", "SOU")] * 2), (None, [])):
        if name:
            _write(root, name, lines)
        refresh_top_airports(spark, root, airports, airlines, f"{base}/report", f"{base}/state")
        found.append({r.AIRPORT_NAME_ORIGIN: r.COUNT for r in spark.read.parquet(f"{base}/report").collect()})
    assert found == [{"North": 1, "South": 2}, {"North": 3, "South": 2}, {"North": 3, "South": 2}]


def test_line_numbers_survive_many_splits(spark, scratch):
    root = os.path.join(scratch, "big")
    lines = [HEADER] + [_line(FLIGHT_NUMBER=str(i)) for i in range(1, 3001)]
    _write(root, "x/big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_flight_files(spark, root)
        assert df.rdd.getNumPartitions() > 5
        got = {r.line_no: r.FLIGHT_NUMBER for r in df.select("line_no", "FLIGHT_NUMBER").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: i for i in range(1, 3001)}


def test_validation_routes_every_line_once(spark, scratch):
    lines = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)] + [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = ingest.validate_flight_files(spark, df, os.path.join(scratch, "ok"), os.path.join(scratch, "bad"))
    got = {(r.file_name, r.line_no): r.reason for r in out.collect()}
    expected = {}
    for name, body in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        for no, raw in enumerate(body, start=1):
            line = raw[:-1] if raw.endswith("\r") else raw
            if no == 1 or line == "":
                continue
            fields = _python_fields(line)
            if len(fields) != 31:
                expected[(name, no)] = "field_count"
            elif any(k == "int" and f != "" and _python_int(f) is None for (_, k), f in zip(FLIGHT_COLUMNS, fields)):
                expected[(name, no)] = "bad_integer"
            else:
                expected[(name, no)] = None
    assert got == expected
    quarantined = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert {r.line for r in quarantined} >= {"2018,1,2"}


def test_write_by_month_is_idempotent(spark, scratch, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    path = os.path.join(scratch, "by_month")
    first = sorted(map(tuple, storage.write_flights_by_month(spark, flights, path).collect()), key=repr)
    again = sorted(map(tuple, storage.write_flights_by_month(spark, flights, path).collect()), key=repr)
    assert first == again and sum(r[2] for r in first) == flights.count()
    january = flights.where("MONTH = 1 AND YEAR = 2018")
    storage.write_flights_by_month(spark, january.limit(5), path)
    after = {(r.YEAR, r.MONTH): r.rows for r in spark.read.parquet(path).groupBy("YEAR", "MONTH").agg(F.count(F.lit(1)).alias("rows")).collect()}
    assert after[(2018, 1)] == 5 and after[(2018, 2)] == dict(((r[0], r[1]), r[2]) for r in first)[(2018, 2)]


def test_append_batch_inserts_only_new_rows(spark, scratch, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    target = os.path.join(scratch, "store")
    start = flights.limit(100)
    batch = flights.limit(150).union(flights.limit(10))
    out = storage.append_flight_batch(spark, target, batch, initial=start)
    distinct = flights.limit(150).dropDuplicates().count()
    assert out.count() == distinct
    assert storage.append_flight_batch(spark, target, batch).count() == distinct


def test_first_batch_is_stored_together_with_the_initial_rows(spark, scratch, monkeypatch):
    from tests.fixtures import handworked_tables

    flights, _, _ = handworked_tables(spark)
    empty = spark.createDataFrame([tuple([None] * len(FLIGHT_COLUMNS))], flights.schema)  # made up: a row without any value
    rows = flights.union(empty)
    expected = sorted(map(tuple, rows.distinct().collect()), key=repr)

    def no_second_scan(*_):
        raise AssertionError("the new table is read again")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "possible_matches", no_second_scan)
        both = storage.append_flight_batch(spark, os.path.join(scratch, "both"), rows.union(rows), initial=flights.union(flights))
        assert sorted(map(tuple, both.collect()), key=repr) == expected
        alone = storage.append_flight_batch(spark, os.path.join(scratch, "alone"), rows.union(rows))
        assert sorted(map(tuple, alone.collect()), key=repr) == expected


def test_later_batch_adds_only_its_new_rows(spark, scratch):
    from tests.fixtures import handworked_tables

    flights, _, _ = handworked_tables(spark)
    empty = spark.createDataFrame([tuple([None] * len(FLIGHT_COLUMNS))], flights.schema)  # made up: a row without any value
    target = os.path.join(scratch, "store")
    storage.append_flight_batch(spark, target, flights.where("AIRLINE = 'AA'"))
    batch = flights.union(flights).union(empty).union(empty)
    for _ in range(2):
        out = storage.append_flight_batch(spark, target, batch)
        assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, batch.distinct().collect()), key=repr)


def test_only_possible_matches_are_compared_with_a_batch(spark):
    values = [F.when(F.col("id") % (i + 2) > 0, F.col("id") + i).cast(kind).alias(c) for i, (c, kind) in enumerate(FLIGHT_COLUMNS)]
    batch = spark.range(1, 101).select(*values)
    stored = spark.range(51, 2001).select(*values)
    rows = set(map(tuple, spark.range(51, 101).select(*values).collect()))
    assert set(map(tuple, storage.possible_matches(stored, batch).collect())) == rows
    assert set(map(tuple, storage.possible_matches(stored, batch, slots=50).collect())) > rows


def test_deduplicate_counts_copies(spark, scratch):
    from tests.fixtures import handworked_tables

    flights, _, _ = handworked_tables(spark)
    doubled = flights.union(flights.limit(3))
    out = storage.deduplicate_flights(spark, doubled, os.path.join(scratch, "dedup"))
    assert out.agg(F.sum("copies")).first()[0] == doubled.count()
    assert out.count() == flights.count()


def test_validation_of_table_lines_matches_python(spark, medium_dir, scratch):
    lines = spark.read.parquet(os.path.join(medium_dir, "flight_files.parquet")).select("file_name", "line_no", "line")
    out = ingest.validate_flight_files(spark, lines, os.path.join(scratch, "ok"), os.path.join(scratch, "bad"))
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in out.collect()}
    firsts = {}
    rows = lines.collect()
    for r in rows:
        firsts[r.file_name] = min(firsts.get(r.file_name, r.line_no), r.line_no)
    expected = {}
    for r in rows:
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == firsts[r.file_name] or line == "":
            continue
        fields = _python_fields(line)
        if len(fields) != 31:
            expected[(r.file_name, r.line_no)] = ("rejected", "field_count")
        elif any(k == "int" and f != "" and _python_int(f) is None for (_, k), f in zip(FLIGHT_COLUMNS, fields)):
            expected[(r.file_name, r.line_no)] = ("rejected", "bad_integer")
        else:
            expected[(r.file_name, r.line_no)] = ("ok", None)
    assert got == expected


def test_fields_are_split_from_the_left(spark):
    from pyspark.sql import functions as F

    from aerolytics.sources.flight_files import split_fields

    # made-up lines; the last ones have a quote that never ends
    lines = {'a,"b,c",d': ["a", "b,c", "d"], ",x,": ["", "x", ""], "": [""], 'a,"b,c': ["a", '"b,c'], '"a""b",c"d,e': ['a"b', 'c"d,e']}
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in got.collect()} == lines


def test_lone_carriage_return_stays_in_its_line(spark, tmp_path):
    from aerolytics.sources.flight_files import read_text_lines

    (tmp_path / "a.csv").write_bytes(b"head\none\rstill one\ntwo\r\n")
    rows = {r.line_no: r.line.rstrip("\r") for r in read_text_lines(spark, str(tmp_path)).collect()}
    assert rows == {1: "head", 2: "one\rstill one", 3: "two"}
