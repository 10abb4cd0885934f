"""Graph jobs against brute force on a small made-up route network; sketch
error bounds and model properties on the test tables."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolytics.plans import approx, models, network
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA

# Made-up routes (origin, destination, flights); X->X is a self-route, Z only receives.
ROUTES = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("C", "D", 1), ("D", "E", 2), ("E", "D", 1),
          ("B", "Z", 1), ("X", "X", 4), ("Q", "R", 1), (None, "A", 2), ("A", None, 1)]


@pytest.fixture(scope="module")
def graph_flights(spark):
    rows = []
    for o, d, n in ROUTES:
        for _ in range(n):
            values = dict.fromkeys(FLIGHT_COLUMN_NAMES)
            values.update(ORIGIN_AIRPORT=o, DESTINATION_AIRPORT=d, CANCELLED=0)
            rows.append(tuple(values[c] for c in FLIGHT_COLUMN_NAMES))
    cancelled = dict.fromkeys(FLIGHT_COLUMN_NAMES)
    cancelled.update(ORIGIN_AIRPORT="D", DESTINATION_AIRPORT="Q", CANCELLED=1)
    rows.append(tuple(cancelled[c] for c in FLIGHT_COLUMN_NAMES))
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def _edges(directed_ok=lambda o, d: True):
    return [(o, d, n) for o, d, n in ROUTES if o is not None and d is not None and directed_ok(o, d)]


def test_pagerank_matches_power_iteration(graph_flights):
    got = {r.airport: r.rank for r in network.airport_pagerank(graph_flights).collect()}
    edges = _edges(lambda o, d: o != d)
    nodes = sorted({o for o, _, _ in edges} | {d for _, d, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for o, d, n in edges:
        w[ix[o], ix[d]] += n
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * (r @ p + r[out == 0].sum() / len(nodes))
    assert set(got) == set(nodes)
    assert all(abs(got[n] - r[ix[n]]) / r[ix[n]] < 1e-6 for n in nodes)


def test_components(graph_flights):
    got = {r.airport: (r.component, r.size) for r in network.airport_connected_components(graph_flights).collect()}
    assert got == {
        "A": ("A", 6), "B": ("A", 6), "C": ("A", 6), "D": ("A", 6), "E": ("A", 6), "Z": ("A", 6),
        "X": ("X", 1), "Q": ("Q", 2), "R": ("Q", 2),
    }


def test_hops_from_busiest_origin(graph_flights):
    got = {r.airport: r.hops for r in network.hub_min_hops(graph_flights).collect()}
    assert got == {"A": 0, "B": 1, "C": 1, "Z": 2, "D": 2, "E": 3}


def test_triangles_brute_force(graph_flights):
    und = {frozenset((o, d)) for o, d, _ in _edges(lambda o, d: o != d)}
    nodes = {n for e in und for n in e}
    deg = {n: sum(n in e for e in und) for n in nodes}
    tri = {n: 0 for n in nodes}
    for a, b, c in itertools.combinations(sorted(nodes), 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= und:
            for n in (a, b, c):
                tri[n] += 1
    got = {r.airport: (r.degree, r.triangles) for r in network.route_triangles(graph_flights).collect()}
    assert got == {n: (deg[n], tri[n]) for n in nodes}


@pytest.fixture(scope="module")
def flights_medium(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/flights.parquet")


def test_distinct_sketch_within_bounds(flights_medium):
    est = {r.airline: r.tails for r in approx.approx_distinct_tails_by_airline(flights_medium).collect()}
    rows = flights_medium.where("CANCELLED = 0 AND AIRLINE IS NOT NULL AND TAIL_NUMBER IS NOT NULL")
    exact = {r.AIRLINE: r.n for r in rows.groupBy("AIRLINE").agg(F.count_distinct("TAIL_NUMBER").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_sketch_rank_error(flights_medium):
    got = {r.origin: r for r in approx.approx_delay_quantiles_by_airport(flights_medium).collect()}
    rows = flights_medium.where("CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL").select("ORIGIN_AIRPORT", "ARRIVAL_DELAY").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.ORIGIN_AIRPORT, []).append(r.ARRIVAL_DELAY)
    for origin, values in groups.items():
        values = np.sort(values)
        row = got[origin]
        assert row.flights == len(values)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            share = np.searchsorted(values, v, side="right") / len(values)
            low = np.searchsorted(values, v, side="left") / len(values)
            assert low - 0.01 <= p <= share + 0.01


def test_sample_is_reproducible_and_stratified(flights_medium):
    a = approx.stratified_flight_sample(flights_medium, 0.01, 3)
    b = approx.stratified_flight_sample(flights_medium, 0.01, 3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = {r.AIRLINE: r["count"] for r in flights_medium.groupBy("AIRLINE").count().collect()}
    kept = {r.AIRLINE: r["count"] for r in a.groupBy("AIRLINE").count().collect()}
    for airline, n in sizes.items():
        k = kept.get(airline, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1e-9


def test_clusters_are_nearest_mean(flights_medium):
    clusters = {r.airport: r.cluster for r in models.airport_delay_clusters(flights_medium).collect()}
    profiles = {r.airport: np.array([r[f"h{h:02d}"] for h in range(24)]) for r in models.airport_delay_profiles(flights_medium).collect()}
    assert set(clusters) == set(profiles)
    means = {c: np.mean([profiles[a] for a in clusters if clusters[a] == c], axis=0) for c in set(clusters.values())}
    for airport, c in clusters.items():
        own = np.sum((profiles[airport] - means[c]) ** 2)
        assert all(own <= np.sum((profiles[airport] - m) ** 2) + 1e-9 for m in means.values())


def test_clustering_runs_few_tasks_per_iteration(spark):
    flights = spark.range(6000).selectExpr(
        "0 AS CANCELLED", "concat('A', id % 10) AS ORIGIN_AIRPORT", "'1205' AS SCHEDULED_DEPARTURE", "string(id % 10 * 7) AS DEPARTURE_DELAY"
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        clusters = models.airport_delay_clusters(flights)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert clusters.count() == 10 and clusters.rdd.getNumPartitions() == 1


def test_forecast_beats_naive(flights_medium):
    rows = models.daily_delay_forecast(flights_medium).collect()
    both = [r for r in rows if r.actual is not None and r.naive is not None and r.forecast is not None]
    assert len({r.airport for r in rows}) == 10 and len({r.date for r in rows}) == 7
    mae = np.mean([abs(r.forecast - r.actual) for r in both])
    naive = np.mean([abs(r.naive - r.actual) for r in both])
    assert mae <= naive


def test_daily_aircraft_sketch_within_bounds(flights_medium):
    from aerolytics.plans.common import flight_date

    est = {r.date: r.aircraft for r in approx.approx_daily_active_aircraft(flights_medium).collect()}
    rows = flights_medium.where("CANCELLED = 0 AND TAIL_NUMBER IS NOT NULL").withColumn("d", flight_date())
    exact = {r.d: r.n for r in rows.where("d IS NOT NULL").groupBy("d").agg(F.count_distinct("TAIL_NUMBER").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_models_beat_their_baselines_on_held_out_months(flights_medium):
    reg = models.arrival_delay_regression(flights_medium).first()
    assert reg.n_train > 0 and reg.n_test > 0 and reg.mae < reg.baseline_mae
    risk = models.delay_risk_classifier(flights_medium).first()
    assert risk.auc >= 0.6
    cancel = models.cancellation_risk_classifier(flights_medium).first()
    from aerolytics.plans.common import flight_date

    year = models.main_year(flights_medium)
    test_rows = flights_medium.where((F.col("YEAR") == year) & (F.col("MONTH") >= 10) & F.col("CANCELLED").isin(0, 1))
    test_rows = test_rows.where(flight_date().isNotNull())
    assert cancel.n_test == test_rows.count()
    assert cancel.positive_rate == pytest.approx(test_rows.agg(F.avg("CANCELLED")).first()[0], abs=1e-12)
    assert cancel.auc > 0.5
