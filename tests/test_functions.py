import datetime as dt

from pyspark.sql import functions as F

from aerolytics.functions import clock_minutes, date_from_parts, departure_clock_minutes, lenient_int, strict_int


def test_lenient_int(spark):
    cases = {
        " 12 ": 12, "0.9": 0, "-0.4": 0, "1e2": 100, "N/A": None, "−15": None, "+7": 7, "00007": 7,
        "15 min": None, "": None, "abc": None, "1d": None, ".": None, "9" * 40: None, "-2147483648": -2147483648,
        "2147483648": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_int("t").alias("v")).collect()}
    assert got == cases


def test_strict_int(spark):
    cases = {"12": 12, "+3": 3, "-4": -4, "12.0": None, "unknown": None, " 5": None, "2147483648": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.v for r in df.select("t", strict_int("t").alias("v")).collect()} == cases


def test_date_from_parts(spark):
    cases = [
        ((2018, 2, 28), dt.date(2018, 2, 28)), ((2016, 2, 29), dt.date(2016, 2, 29)), ((2018, 2, 30), None),
        ((2018, 13, 1), None), ((2018, 1, 0), None), ((None, 1, 1), None), ((2018, 1, None), None), ((0, 1, 1), None),
    ]
    df = spark.createDataFrame([p for p, _ in cases], "y int, m int, d int")
    got = [r.v for r in df.select(date_from_parts("y", "m", "d").alias("v")).collect()]
    assert got == [e for _, e in cases]


def test_departure_clock(spark):
    cases = {"5": 5, "930": 570, " 0635 ": 395, "2400": 1440, "2401": None, "2460": None, "1260": None, "12345": None,
             "ab": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", departure_clock_minutes("t").alias("v")).collect()}
    assert got == cases


def test_numeric_clock(spark):
    df = spark.createDataFrame([(649,), (2400,), (2430,), (-5,), (1261,)], "n int")
    got = [r.v for r in df.select(clock_minutes(F.col("n")).alias("v")).collect()]
    assert got == [409, 1440, 1470, None, None]
