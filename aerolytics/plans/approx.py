"""Cheap one-pass statistics for the full history: sketches instead of
exact distinct counts and quantiles, and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.plans.common import flight_date, operated
from aerolytics.schemas import FLIGHT_COLUMN_NAMES

# Relative standard deviation of the HyperLogLog++ distinct counts (1%:
# a 5% error is five standard deviations away).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Copies of one row that are numbered at a time.
COPY_BLOCK = 10_000


def approx_distinct_tails_by_airline(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct aircraft each carrier flew."""
    rows = operated(flights).where(F.col("AIRLINE").isNotNull() & F.col("TAIL_NUMBER").isNotNull())
    return rows.groupBy(F.col("AIRLINE").alias("airline")).agg(
        F.approx_count_distinct("TAIL_NUMBER", rsd).alias("tails")
    )


def approx_delay_quantiles_by_airport(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per origin, from a
    mergeable quantile sketch built in one pass."""
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull())
    q = F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("origin")).agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return agg.select(
        "origin", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_heavy_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed routes by operated flights.

    Counting per route is one pass with map-side combining: each task
    shuffles one partial count per route it saw, and the final top ``k``
    is a per-task top-k.  The counts are exact, which meets any error bound.
    """
    rows = operated(flights).where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull())
    counts = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    return counts.orderBy(F.col("flights").desc(), "origin", "destination").limit(k)


def approx_daily_active_aircraft(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct aircraft flying each day."""
    rows = operated(flights).where(F.col("TAIL_NUMBER").isNotNull()).withColumn("date", flight_date())
    return rows.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.approx_count_distinct("TAIL_NUMBER", rsd).alias("aircraft")
    )


def stratified_flight_sample(
    flights: DataFrame, fraction: float = 0.01, seed: int = 42, min_rows: int = 1000
) -> DataFrame:
    """About ``fraction`` of each carrier's flights.

    Equal rows are numbered, and each is kept by a hash of the seed, its content
    and its number.  So copies are drawn independently, and the sample doesn't
    depend on how the files are split.  Each carrier with ``min_rows`` rows or
    more keeps at least the row with its smallest hash.
    """
    rows = flights.groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    columns = [x for c in FLIGHT_COLUMN_NAMES for x in (F.col(c).isNull(), F.col(c))]
    # numbers come in blocks, so that no array grows with the number of copies
    last_block = F.floor((F.col("_copies") - 1) / COPY_BLOCK)
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *columns)).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    start = F.col("_block") * COPY_BLOCK
    rows = rows.withColumn("_copy", F.explode(F.sequence(start + 1, F.least(start + COPY_BLOCK, "_copies"))))
    rows = rows.withColumn("_draw", F.shiftrightunsigned(F.xxhash64("_hash", "_copy"), 11))
    limit = int(fraction * (1 << 53))
    least = rows.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(F.col("_draw").alias("draw"), F.struct(*FLIGHT_COLUMN_NAMES).alias("row"))).alias("_least")
    )
    missed = least.where((F.col("_rows") >= min_rows) & (F.col("_least.draw") >= limit)).select("_least.row.*")
    return rows.where(F.col("_draw") < limit).select(*FLIGHT_COLUMN_NAMES).unionByName(missed)


# Plain SQL giving the exact values the sketches estimate.
APPROX_HEAVY_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS flights FROM flights
WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
GROUP BY 1, 2 ORDER BY flights DESC, origin, destination LIMIT 20
"""
