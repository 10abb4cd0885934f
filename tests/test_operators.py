import pytest
from pyspark.sql import functions as F

from aerolytics import operators as ops


@pytest.fixture(scope="module")
def df(spark):
    # Made-up rows: a repeated key, a tie, a NULL value and non-positive values.
    return spark.createDataFrame(
        [("a", 3, 1), ("b", 5, -2), ("c", 5, 0), ("d", None, 4), ("a", 1, 2)], "k string, v int, w int"
    )


def test_projection_and_renames(df):
    assert ops.select_columns(df, ["w", "k"]).columns == ["w", "k"]
    assert ops.rename_column(df, "nope", "x").columns == df.columns
    assert ops.drop_column(df, "nope").columns == df.columns
    assert ops.with_constant(df, "label", "x").select("label").distinct().collect()[0][0] == "x"
    assert ops.filter_rows(df, F.col("v") > 3).count() == 2


def test_melt_and_unpivot(df):
    melted = ops.melt_column(df, "attr", "val", "w")
    assert melted.count() == df.count() and set(melted.columns) >= {"attr", "val"}
    long = ops.unpivot_positive(df, ["v", "w"], "name", "value", ids=["k"])
    assert sorted((r.name, r.value) for r in long.collect()) == sorted(
        [("v", 3), ("v", 5), ("v", 5), ("v", 1), ("w", 1), ("w", 4), ("w", 2)]
    )


def test_positive_aggregates(spark):
    t = spark.createDataFrame([(1,), (-3,), (None,), (4,)], "x int")
    r = t.agg(ops.sum_positive("x").alias("s"), ops.count_positive("x").alias("n")).collect()[0]
    assert (r.s, r.n) == (5, 2)
    none = t.where("x > 100").agg(ops.sum_positive("x").alias("s"), ops.count_positive("x").alias("n")).collect()[0]
    assert (none.s, none.n) == (None, 0)


def test_top_n_is_a_per_task_top_k(df):
    out = ops.top_n(df.where("v IS NOT NULL"), "v", "TOP_N", "desc", 2, tie_columns=["k"])
    assert [(r.TOP_N, r.k) for r in out.collect()] == [(1, "b"), (2, "c")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_n_per_group_uses_group_limit(df):
    out = ops.top_n_per_group(df, ["k"], [F.col("v").desc()], 1)
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", 3), ("b", 5), ("c", 5), ("d", None)]
    out.collect()
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_share_of_total(df):
    agg = df.groupBy("k").agg(F.sum("w").alias("w"))
    shares = {r.k: r.share for r in ops.share_of_total(agg, "w", percent=True).collect()}
    assert sum(shares.values()) == pytest.approx(100.0)
    assert shares["d"] == pytest.approx(80.0)


def test_sorts_and_union(df):
    assert [r.v for r in ops.sort_by_column(df, "v", "asc").collect()][0] is None
    assert [r.v for r in ops.sort_by_column(df, "v", "desc").collect()][-1] is None
    assert ops.union_all([df, df]).count() == 10
    with pytest.raises(ValueError):
        ops.sort_by_columns(df, ["v"], "up")


def test_date_range(spark):
    import datetime as dt

    t = spark.createDataFrame([(dt.date(2020, 1, 2),), (None,), (dt.date(2019, 5, 1),)], "d date")
    r = ops.date_range(t, "d").collect()[0]
    assert (r.first_date, r.last_date) == (dt.date(2019, 5, 1), dt.date(2020, 1, 2))


def test_number_within_groups_matches_window(spark):
    from pyspark.sql import Window

    # Made-up rows: group 'hot' dominates; a NULL group and ties in the order column included.
    rows = [("hot", i // 3, i) for i in range(3000)] + [("cold", i, i) for i in range(5)] + [(None, 1, 7), (None, 0, 8)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    order = [F.col("k").asc(), F.col("v").asc()]
    got = ops.number_within_groups(df, ["g"], F.floor(F.col("k") / 100), order, "seq", "v", "prev_v")
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("seq", F.row_number().over(w)).withColumn("prev_v", F.lag("v").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_number_within_groups_gives_the_size_of_each_group(spark):
    # made-up rows: repeated ones, a NULL group and a NULL piece included
    rows = [("a", k, v) for k in (0, 1, 60, 61, 200, 200) for v in (1, None)] + [(None, 5, 1), (None, 70, 2), ("b", None, 3), ("b", 3, 3)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = ops.number_within_groups(df, ["g"], F.floor(F.col("k") / 60), [F.col("k")], "seq", "v", "before", "rows")
    assert got.columns == ["g", "k", "v", "seq", "before", "rows"]
    assert sorted((r.g or "", r.seq, r["rows"]) for r in got.collect()) == sorted(
        [("a", i, 12) for i in range(1, 13)] + [("", i, 2) for i in (1, 2)] + [("b", i, 2) for i in (1, 2)])
    assert got.limit(0).union(got).where("g IS NULL").orderBy("seq").select("k", "before").collect() == [(5, None), (70, 1)]
    assert got.where("g = 'b'").orderBy("seq").select("k", "before").collect() == [(None, None), (3, 3)]


def test_number_within_groups_numbers_each_row_once(spark):
    # 400,000 made-up rows of one group, with ties and a column outside the order
    df = spark.range(400_000).selectExpr("'hot' AS g", "id % 5000 AS k", "uuid() AS other")
    got = ops.number_within_groups(df, ["g"], F.floor(F.col("k") / 60), [F.col("k")], "seq")
    ends = got.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(ends) == (400_000, 1, 400_000)
    assert got.where(F.floor((F.col("seq") - 1) / 80) != F.col("k")).isEmpty()


def test_single_extreme_rows_do_not_fail_a_job(spark):
    from aerolytics.plans import general, metrics
    from aerolytics.schemas import FLIGHTS_SCHEMA

    # made-up flights: one without an arrival delay in its month, one with an impossible schedule
    base = dict.fromkeys(FLIGHTS_SCHEMA.names) | {"AIRLINE": "AA", "MONTH": 1, "CANCELLED": 0, "DIVERTED": 0}
    rows = [base, base | {"SCHEDULED_TIME": 2**31 - 1, "ELAPSED_TIME": -5}]
    flights = spark.createDataFrame([tuple(r[c] for c in FLIGHTS_SCHEMA.names) for r in rows], FLIGHTS_SCHEMA)
    assert [r.ON_TIME_PERCENT for r in general.on_time_percent_by_airline_month(flights).collect()] == [None]
    assert {r.PADDING for r in general.route_schedule_view(flights).collect()} == {None}
    assert metrics.schedule_padding_by_route(flights).first().mean_padding == 2**31 + 4


def test_sample_does_not_depend_on_splits_and_keeps_large_carriers(spark, small_dir):
    from aerolytics.plans.approx import stratified_flight_sample

    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(stratified_flight_sample(flights)) == rows(stratified_flight_sample(flights.repartition(7)))
    rare = stratified_flight_sample(flights, fraction=1e-9, min_rows=100)
    large = flights.groupBy("AIRLINE").count().where("count >= 100")
    assert rare.count() == large.count()


def test_sample_draws_each_copy_of_a_row(spark):
    from aerolytics.plans.approx import stratified_flight_sample
    from aerolytics.schemas import FLIGHTS_SCHEMA

    # a made-up flight, 50,000 times
    row = [F.lit("AA" if f.name == "AIRLINE" else None).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA]
    kept = stratified_flight_sample(spark.range(50_000).select(*row)).count()
    assert abs(kept - 500) <= 4 * 500**0.5


def test_csv_keeps_line_breaks(spark, scratch):
    from aerolytics.sources.csv import csv_scan, csv_sink

    df = spark.createDataFrame([("a", "two\nlines"), ("b", "one, \"quoted\"")], "k string, v string")
    csv_sink(df, f"{scratch}/t")
    assert sorted(map(tuple, csv_scan(spark, f"{scratch}/t", df.schema, multi_line=True).collect())) == sorted(map(tuple, df.collect()))


def test_general_operators_on_handworked_rows(spark):
    from aerolytics.operators import aggregates, basic, joins

    a = spark.createDataFrame([("x", 1, 2), ("x", 3, 4), ("y", 5, None)], "k string, a int, b int")
    b = spark.createDataFrame([("x", "X"), ("z", "Z")], "k string, name string")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(joins.join_tables(a, b, "k")) == [("x", 1, 2, "X"), ("x", 3, 4, "X")]
    assert rows(joins.join_tables(a, b, ["k"], "full")) == [("x", 1, 2, "X"), ("x", 3, 4, "X"), ("y", 5, None, None), ("z", None, None, "Z")]
    assert rows(aggregates.group_by_key(a, "k", F.sum("a").alias("s"))) == [("x", 4), ("y", 5)]
    assert rows(aggregates.group_by_keys(a, ["k", "b"], [F.max("a"), F.count("b")])) == [("x", 2, 1, 1), ("x", 4, 3, 1), ("y", None, 5, 0)]
    assert rows(aggregates.global_aggregate(a, [F.sum("a"), F.count("b")])) == [(9, 2)]
    assert rows(aggregates.global_aggregate(a.limit(0), [F.count("a")])) == [(0,)]
    assert rows(basic.select_expressions(a, [F.col("b"), (F.col("a") + F.col("b")).alias("c")])) == [(2, 3), (4, 7), (None, None)]
    assert rows(basic.with_expression(a, "a", F.col("a") * 10)) == [("x", 10, 2), ("x", 30, 4), ("y", 50, None)]
    renamed = basic.rename_column(a, "a", "c")
    assert renamed.columns == ["k", "c", "b"] and rows(renamed) == rows(a)
    assert rows(basic.drop_column(a, "a")) == [("x", 2), ("x", 4), ("y", None)]
