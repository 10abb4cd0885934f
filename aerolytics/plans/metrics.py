"""Carrier and airport punctuality metrics over the flights fact.

Codes are taken as written (case and blanks matter) and repeated rows count
again unless a job says otherwise.  Every job aggregates first, with a
partial aggregate in each map task, and runs any window only over the
aggregated rows, so a hot hub or carrier never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.plans.common import dep_clock, dep_delay, flight_date, flight_month, operated
from aerolytics.plans.sql import DEP_CLOCK_SQL, DEP_DELAY_SQL, FLIGHT_DATE_SQL
from aerolytics.schemas import DELAY_CAUSES

MONTH_SQL = f"CAST(date_trunc('month', {FLIGHT_DATE_SQL}) AS DATE)"


def airline_monthly_scorecard(flights: DataFrame) -> DataFrame:
    """Per carrier code and month: flights, cancellations, diversions,
    arrivals, on-time arrivals, on-time rate and mean arrival delay."""
    rows = flights.withColumn("month", flight_month()).where(F.col("month").isNotNull())
    cancelled = F.col("CANCELLED")
    arrived = (cancelled == 0) & F.col("ARRIVAL_DELAY").isNotNull()
    agg = rows.groupBy(F.col("AIRLINE").alias("airline"), "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled == 1).alias("cancelled"),
        F.count_if((F.col("DIVERTED") == 1) & (cancelled == 0)).alias("diverted"),
        F.count_if(arrived).alias("arrivals"),
        F.count_if(arrived & (F.col("ARRIVAL_DELAY") <= 0)).alias("on_time"),
        F.avg(F.when(cancelled == 0, F.col("ARRIVAL_DELAY"))).alias("mean_arrival_delay"),
    )
    return agg.select(
        "airline",
        "month",
        "flights",
        "cancelled",
        "diverted",
        "arrivals",
        "on_time",
        F.try_divide(F.col("on_time").cast("double"), F.col("arrivals").cast("double")).alias("on_time_rate"),
        "mean_arrival_delay",
    )


AIRLINE_MONTHLY_SCORECARD_SQL = f"""
SELECT AIRLINE AS airline, {MONTH_SQL} AS month, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1 AND CANCELLED = 0) AS diverted,
       count(*) FILTER (WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL) AS arrivals,
       count(*) FILTER (WHERE CANCELLED = 0 AND ARRIVAL_DELAY <= 0) AS on_time,
       CAST(count(*) FILTER (WHERE CANCELLED = 0 AND ARRIVAL_DELAY <= 0) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL), 0) AS on_time_rate,
       avg(ARRIVAL_DELAY) FILTER (WHERE CANCELLED = 0) AS mean_arrival_delay
FROM flights WHERE {FLIGHT_DATE_SQL} IS NOT NULL
GROUP BY 1, 2
"""


def airline_monthly_dense_rank(flights: DataFrame) -> DataFrame:
    """Carriers ranked each month by on-time arrival rate; equal rates share
    a rank and ranks have no gaps."""
    rows = operated(flights).where(
        F.col("ARRIVAL_DELAY").isNotNull() & F.col("AIRLINE").isNotNull()
    ).withColumn("month", flight_month()).where(F.col("month").isNotNull())
    agg = rows.groupBy("month", F.col("AIRLINE").alias("airline")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("ARRIVAL_DELAY") <= 0).alias("on_time")
    )
    rated = agg.withColumn("rate", F.col("on_time").cast("double") / F.col("arrivals").cast("double"))
    w = Window.partitionBy("month").orderBy(F.col("rate").desc())
    return rated.withColumn("rank", F.dense_rank().over(w).cast("int")).select(
        "month", "airline", "arrivals", "on_time", "rate", "rank"
    )


AIRLINE_MONTHLY_DENSE_RANK_SQL = f"""
WITH agg AS (
  SELECT {MONTH_SQL} AS month, AIRLINE AS airline, count(*) AS arrivals,
         count(*) FILTER (WHERE ARRIVAL_DELAY <= 0) AS on_time
  FROM flights
  WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL AND AIRLINE IS NOT NULL AND {FLIGHT_DATE_SQL} IS NOT NULL
  GROUP BY 1, 2)
SELECT month, airline, arrivals, on_time, CAST(on_time AS DOUBLE) / arrivals AS rate,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY CAST(on_time AS DOUBLE) / arrivals DESC) AS INTEGER) AS rank
FROM agg
"""


def airport_delay_anomaly_days(flights: DataFrame, min_days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Airport days whose mean departure delay lies ``threshold`` or more
    sample standard deviations above the airport's mean day."""
    rows = operated(flights).select(
        F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("date"), dep_delay().alias("d")
    ).where(F.col("airport").isNotNull() & F.col("date").isNotNull() & F.col("d").isNotNull())
    days = rows.groupBy("airport", "date").agg(F.count(F.lit(1)).alias("flights"), F.avg("d").alias("day_mean"))
    w = Window.partitionBy("airport")
    stats = days.select(
        "*",
        F.avg("day_mean").over(w).alias("mu"),
        F.stddev_samp("day_mean").over(w).alias("sigma"),
        F.count(F.lit(1)).over(w).alias("n_days"),
    )
    scored = stats.where((F.col("n_days") >= min_days) & (F.col("sigma") != 0)).withColumn(
        "z", (F.col("day_mean") - F.col("mu")) / F.col("sigma")
    )
    return scored.where(F.col("z") >= threshold).select("airport", "date", "flights", "day_mean", "z")


AIRPORT_DELAY_ANOMALY_DAYS_SQL = f"""
WITH rows AS (
  SELECT ORIGIN_AIRPORT AS airport, {FLIGHT_DATE_SQL} AS date, {DEP_DELAY_SQL} AS d FROM flights
  WHERE CANCELLED = 0),
days AS (
  SELECT airport, date, count(*) AS flights, avg(d) AS day_mean FROM rows
  WHERE airport IS NOT NULL AND date IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
stats AS (
  SELECT *, avg(day_mean) OVER w AS mu, stddev_samp(day_mean) OVER w AS sigma, count(*) OVER w AS n_days
  FROM days WINDOW w AS (PARTITION BY airport))
SELECT airport, date, flights, day_mean, (day_mean - mu) / sigma AS z FROM stats
WHERE n_days >= 30 AND sigma <> 0 AND (day_mean - mu) / sigma >= 3
"""


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Operated departures and mean departure delay per origin and scheduled
    hour ('2400' counts as hour 0)."""
    rows = operated(flights).select(
        F.col("ORIGIN_AIRPORT").alias("origin"), dep_clock().alias("clock"), dep_delay().alias("d")
    ).where(F.col("clock").isNotNull())
    rows = rows.withColumn("hour", (F.floor(F.col("clock") / 60) % 24).cast("int"))
    return rows.groupBy("origin", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.avg("d").alias("mean_dep_delay")
    )


HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH rows AS (
  SELECT ORIGIN_AIRPORT AS origin, {DEP_CLOCK_SQL} AS clock, {DEP_DELAY_SQL} AS d FROM flights WHERE CANCELLED = 0)
SELECT origin, CAST((clock // 60) % 24 AS INTEGER) AS hour, count(*) AS departures, avg(d) AS mean_dep_delay
FROM rows WHERE clock IS NOT NULL GROUP BY 1, 2
"""


def taxi_out_by_airport_month(flights: DataFrame) -> DataFrame:
    """Taxi-out minutes per origin and month, from the text field: only
    all-digit values count."""
    taxi = F.trim(F.col("TAXI_OUT"))
    rows = operated(flights).select(
        F.col("ORIGIN_AIRPORT").alias("origin"),
        flight_month().alias("month"),
        F.when(taxi.rlike(r"^[0-9]+$"), taxi).try_cast("int").alias("taxi"),
    ).where(F.col("month").isNotNull() & F.col("taxi").isNotNull())
    return rows.groupBy("origin", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("taxi").alias("mean_taxi_out"), F.max("taxi").alias("max_taxi_out")
    )


TAXI_OUT_BY_AIRPORT_MONTH_SQL = f"""
WITH rows AS (
  SELECT ORIGIN_AIRPORT AS origin, {MONTH_SQL} AS month,
         CASE WHEN regexp_full_match(trim(TAXI_OUT), '[0-9]+') THEN TRY_CAST(trim(TAXI_OUT) AS INTEGER) END AS taxi
  FROM flights WHERE CANCELLED = 0)
SELECT origin, month, count(*) AS flights, avg(taxi) AS mean_taxi_out, max(taxi) AS max_taxi_out
FROM rows WHERE month IS NOT NULL AND taxi IS NOT NULL GROUP BY 1, 2
"""


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Mean scheduled-minus-actual elapsed time and the share of overruns per
    route and carrier, over completed, non-diverted flights."""
    rows = flights.where(
        (F.col("CANCELLED") == 0)
        & (F.col("DIVERTED") == 0)
        & F.col("SCHEDULED_TIME").isNotNull()
        & F.col("ELAPSED_TIME").isNotNull()
    )
    return rows.groupBy(
        F.col("ORIGIN_AIRPORT").alias("origin"),
        F.col("DESTINATION_AIRPORT").alias("destination"),
        F.col("AIRLINE").alias("airline"),
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("SCHEDULED_TIME").cast("bigint") - F.col("ELAPSED_TIME")).alias("mean_padding"),
        (F.count_if(F.col("ELAPSED_TIME") > F.col("SCHEDULED_TIME")) / F.count(F.lit(1))).alias("late_share"),
    )


SCHEDULE_PADDING_BY_ROUTE_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, AIRLINE AS airline, count(*) AS flights,
       avg(SCHEDULED_TIME - ELAPSED_TIME) AS mean_padding,
       CAST(count(*) FILTER (WHERE ELAPSED_TIME > SCHEDULED_TIME) AS DOUBLE) / count(*) AS late_share
FROM flights
WHERE CANCELLED = 0 AND DIVERTED = 0 AND SCHEDULED_TIME IS NOT NULL AND ELAPSED_TIME IS NOT NULL
GROUP BY 1, 2, 3
"""


def airline_market_share_by_airport(flights: DataFrame) -> DataFrame:
    """Each carrier's share of operated departures at each origin, with its
    rank there (ties share a rank)."""
    counts = operated(flights).groupBy(
        F.col("ORIGIN_AIRPORT").alias("origin"), F.col("AIRLINE").alias("airline")
    ).agg(F.count(F.lit(1)).alias("departures"))
    w = Window.partitionBy("origin")
    return counts.select(
        "origin",
        "airline",
        "departures",
        (F.col("departures") / F.sum("departures").over(w)).alias("share"),
        F.rank().over(w.orderBy(F.col("departures").desc())).cast("int").alias("rank"),
    )


AIRLINE_MARKET_SHARE_BY_AIRPORT_SQL = """
WITH c AS (SELECT ORIGIN_AIRPORT AS origin, AIRLINE AS airline, count(*) AS departures
           FROM flights WHERE CANCELLED = 0 GROUP BY 1, 2)
SELECT origin, airline, departures,
       CAST(departures AS DOUBLE) / sum(departures) OVER (PARTITION BY origin) AS share,
       CAST(rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS INTEGER) AS rank
FROM c
"""


def route_competition_index(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, number of carriers, Herfindahl index of
    carrier shares and the leading carrier's share."""
    rows = operated(flights).where(
        F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull() & F.col("AIRLINE").isNotNull()
    )
    per_carrier = rows.groupBy(
        F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"), "AIRLINE"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_route = per_carrier.groupBy("origin", "destination").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("carriers"),
        F.sum(F.col("n") * F.col("n")).alias("sum_sq"),
        F.max("n").alias("top"),
    )
    total = F.col("flights").cast("double")
    return per_route.select(
        "origin",
        "destination",
        "flights",
        "carriers",
        (F.col("sum_sq").cast("double") / (total * total)).alias("hhi"),
        (F.col("top").cast("double") / total).alias("top_share"),
    )


ROUTE_COMPETITION_INDEX_SQL = """
WITH pc AS (
  SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, AIRLINE, count(*) AS n FROM flights
  WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL AND AIRLINE IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT origin, destination, CAST(sum(n) AS BIGINT) AS flights, count(*) AS carriers,
       CAST(sum(n * n) AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS hhi,
       CAST(max(n) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS top_share
FROM pc GROUP BY 1, 2
"""


def tail_utilization_top(flights: DataFrame, n: int = 10) -> DataFrame:
    """Per carrier, the ``n`` aircraft with the most airborne minutes."""
    rows = operated(flights).where(
        F.col("TAIL_NUMBER").isNotNull() & F.col("AIRLINE").isNotNull() & F.col("AIR_TIME").isNotNull()
    )
    per_tail = rows.groupBy(F.col("AIRLINE").alias("airline"), F.col("TAIL_NUMBER").alias("tail_number")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("AIR_TIME").cast("bigint").alias("air_minutes")
    )
    w = Window.partitionBy("airline").orderBy(
        F.col("air_minutes").desc(), F.col("legs").desc(), F.col("tail_number").asc()
    )
    ranked = per_tail.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("airline", F.col("rank").cast("int").alias("rank"), "tail_number", "legs", "air_minutes")


TAIL_UTILIZATION_TOP_SQL = """
WITH t AS (
  SELECT AIRLINE AS airline, TAIL_NUMBER AS tail_number, count(*) AS legs, CAST(sum(AIR_TIME) AS BIGINT) AS air_minutes
  FROM flights WHERE CANCELLED = 0 AND TAIL_NUMBER IS NOT NULL AND AIRLINE IS NOT NULL AND AIR_TIME IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY airline ORDER BY air_minutes DESC, legs DESC, tail_number ASC) AS rank FROM t)
SELECT airline, CAST(rank AS INTEGER) AS rank, tail_number, legs, air_minutes FROM r WHERE rank <= 10
"""

# Arrival-delay buckets: label and inclusive minute bounds (open ends are NULL).
DELAY_BUCKETS = [
    ("early", None, -1),
    ("on_time", 0, 0),
    ("1_15", 1, 15),
    ("16_60", 16, 60),
    ("61_180", 61, 180),
    ("over_180", 181, None),
]


def _bucket(col):
    expr = None
    for label, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= lo)
        if hi is not None:
            cond = cond & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def delay_bucket_histogram(flights: DataFrame) -> DataFrame:
    """Arrival delays per carrier in fixed minute buckets, with each bucket's
    share of the carrier's flights."""
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull())
    counts = rows.groupBy(F.col("AIRLINE").alias("airline"), _bucket(F.col("ARRIVAL_DELAY")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    return counts.withColumn("share", F.col("flights") / F.sum("flights").over(Window.partitionBy("airline")))


DELAY_BUCKET_HISTOGRAM_SQL = """
WITH c AS (
  SELECT AIRLINE AS airline,
         CASE WHEN ARRIVAL_DELAY < 0 THEN 'early' WHEN ARRIVAL_DELAY = 0 THEN 'on_time'
              WHEN ARRIVAL_DELAY <= 15 THEN '1_15' WHEN ARRIVAL_DELAY <= 60 THEN '16_60'
              WHEN ARRIVAL_DELAY <= 180 THEN '61_180' ELSE 'over_180' END AS bucket,
         count(*) AS flights
  FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL GROUP BY 1, 2)
SELECT airline, bucket, flights, CAST(flights AS DOUBLE) / sum(flights) OVER (PARTITION BY airline) AS share FROM c
"""


def airline_cumulative_delay(flights: DataFrame) -> DataFrame:
    """Daily arrival-delay minutes per carrier and their running total."""
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()).withColumn("date", flight_date())
    daily = rows.where(F.col("date").isNotNull()).groupBy(F.col("AIRLINE").alias("airline"), "date").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("ARRIVAL_DELAY").cast("bigint").alias("delay_minutes")
    )
    w = Window.partitionBy("airline").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_minutes", F.sum("delay_minutes").over(w).cast("bigint"))


AIRLINE_CUMULATIVE_DELAY_SQL = f"""
WITH d AS (
  SELECT AIRLINE AS airline, {FLIGHT_DATE_SQL} AS date, count(*) AS flights, CAST(sum(ARRIVAL_DELAY) AS BIGINT) AS delay_minutes
  FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL AND {FLIGHT_DATE_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT airline, date, flights, delay_minutes,
       CAST(sum(delay_minutes) OVER (PARTITION BY airline ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_minutes
FROM d
"""


def route_on_time_ranking(flights: DataFrame, min_flights: int = 30, n: int = 5) -> DataFrame:
    """Per origin, the ``n`` destinations with the best on-time arrival rate
    among routes with at least ``min_flights`` arrivals."""
    rows = operated(flights).where(
        F.col("ARRIVAL_DELAY").isNotNull() & F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull()
    )
    routes = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("ARRIVAL_DELAY") <= 0).alias("on_time")
    )
    routes = routes.where(F.col("arrivals") >= min_flights).withColumn(
        "rate", F.col("on_time").cast("double") / F.col("arrivals").cast("double")
    )
    w = Window.partitionBy("origin").orderBy(F.col("rate").desc(), F.col("arrivals").desc(), F.col("destination").asc())
    ranked = routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("origin", F.col("rank").cast("int").alias("rank"), "destination", "arrivals", "on_time", "rate")


ROUTE_ON_TIME_RANKING_SQL = """
WITH r AS (
  SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS arrivals,
         count(*) FILTER (WHERE ARRIVAL_DELAY <= 0) AS on_time
  FROM flights
  WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 30),
k AS (SELECT *, CAST(on_time AS DOUBLE) / arrivals AS rate,
             row_number() OVER (PARTITION BY origin ORDER BY CAST(on_time AS DOUBLE) / arrivals DESC, arrivals DESC, destination) AS rank
      FROM r)
SELECT origin, CAST(rank AS INTEGER) AS rank, destination, arrivals, on_time, rate FROM k WHERE rank <= 5
"""


def airport_daily_departures_filled(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures for every known airport and every day of the covered
    period, 0 where nothing departed.

    The grid is generated per airport from the period bounds (a scalar
    subquery), not by joining two tables without a key; the counts then
    join it on (airport, day).
    """
    dated = operated(flights).select(F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("day")).where(
        F.col("day").isNotNull()
    )
    bounds = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    codes = airports.where(F.col("IATA_CODE_AIRPORTS").isNotNull()).select(
        F.col("IATA_CODE_AIRPORTS").alias("airport")
    ).distinct()
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    grid = codes.select("airport", F.explode(F.sequence(lo, hi)).alias("day"))
    counts = dated.groupBy("airport", "day").agg(F.count(F.lit(1)).alias("departures"))
    joined = grid.join(counts, ["airport", "day"], "left")
    return joined.select("airport", "day", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"))


AIRPORT_DAILY_DEPARTURES_FILLED_SQL = f"""
WITH dated AS (SELECT ORIGIN_AIRPORT AS airport, {FLIGHT_DATE_SQL} AS day FROM flights WHERE CANCELLED = 0),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM dated WHERE day IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL),
codes AS (SELECT DISTINCT IATA_CODE_AIRPORTS AS airport FROM airports WHERE IATA_CODE_AIRPORTS IS NOT NULL),
c AS (SELECT airport, day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT codes.airport, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS departures
FROM codes CROSS JOIN days LEFT JOIN c ON c.airport = codes.airport AND c.day = days.day
"""


def airline_month_pivot(flights: DataFrame) -> DataFrame:
    """Operated flights per carrier code in twelve month columns plus a total."""
    rows = operated(flights).withColumn("date", flight_date()).where(F.col("date").isNotNull())
    m = F.month("date")
    months = [F.count_if(m == k).alias(f"m{k:02d}") for k in range(1, 13)]
    agg = rows.groupBy(F.col("AIRLINE").alias("airline")).agg(*months)
    total = sum(F.col(f"m{k:02d}") for k in range(1, 13))
    return agg.withColumn("total", total.cast("bigint"))


AIRLINE_MONTH_PIVOT_SQL = (
    "SELECT AIRLINE AS airline, "
    + ", ".join(f"count(*) FILTER (WHERE MONTH = {k}) AS m{k:02d}" for k in range(1, 13))
    + f", count(*) AS total FROM flights WHERE CANCELLED = 0 AND {FLIGHT_DATE_SQL} IS NOT NULL GROUP BY 1"
)


def arrival_delay_rollup(flights: DataFrame) -> DataFrame:
    """Arrival-delay totals per (carrier, origin), per carrier and overall, in
    one result; ``level`` tells the three apart even where a code is NULL."""
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull())
    agg = rows.rollup(F.col("AIRLINE").alias("airline"), F.col("ORIGIN_AIRPORT").alias("origin")).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("ARRIVAL_DELAY").cast("bigint").alias("delay_minutes"),
    )
    level = F.when(F.col("gid") == 0, "airline_origin").when(F.col("gid") == 1, "airline").otherwise("all")
    return agg.select(
        level.alias("level"),
        "airline",
        "origin",
        "flights",
        "delay_minutes",
        (F.col("delay_minutes") / F.col("flights")).alias("mean_delay"),
    )


ARRIVAL_DELAY_ROLLUP_SQL = """
WITH r AS (SELECT AIRLINE, ORIGIN_AIRPORT, ARRIVAL_DELAY FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL)
SELECT 'airline_origin' AS level, AIRLINE AS airline, ORIGIN_AIRPORT AS origin, count(*) AS flights,
       CAST(sum(ARRIVAL_DELAY) AS BIGINT) AS delay_minutes, CAST(sum(ARRIVAL_DELAY) AS DOUBLE) / count(*) AS mean_delay
FROM r GROUP BY 2, 3
UNION ALL
SELECT 'airline', AIRLINE, NULL, count(*), CAST(sum(ARRIVAL_DELAY) AS BIGINT), CAST(sum(ARRIVAL_DELAY) AS DOUBLE) / count(*)
FROM r GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(ARRIVAL_DELAY) AS BIGINT), CAST(sum(ARRIVAL_DELAY) AS DOUBLE) / count(*)
FROM r HAVING count(*) > 0
"""


def _cause_rows(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Reshape per-cause ``<cause>__minutes`` / ``<cause>__flights`` columns
    of aggregated rows into one row per key and cause."""
    structs = F.array(
        *[
            F.struct(
                F.lit(c).alias("cause"),
                F.col(f"{c}__minutes").alias("minutes"),
                F.col(f"{c}__flights").alias("flights"),
            )
            for c in DELAY_CAUSES
        ]
    )
    total = sum(F.coalesce(F.col(f"{c}__minutes"), F.lit(0)) for c in DELAY_CAUSES)
    return agg.select(*keys, total.alias("_total"), F.inline(structs))


def _cause_measures() -> list:
    out = []
    for c in DELAY_CAUSES:
        v = F.col(c)
        out.append(F.sum(F.when(v > 0, v)).cast("bigint").alias(f"{c}__minutes"))
        out.append(F.count_if(v > 0).alias(f"{c}__flights"))
    return out


def delay_cause_by_airline_month(flights: DataFrame) -> DataFrame:
    """Per carrier, month and delay cause: minutes, flights carrying it and
    its share of the carrier-month's cause minutes.

    Aggregated to one row per carrier-month before reshaping, so the shuffle
    carries one row per key and task, not five per flight.
    """
    rows = operated(flights).withColumn("month", flight_month()).where(F.col("month").isNotNull())
    agg = rows.groupBy(F.col("AIRLINE").alias("airline"), "month").agg(*_cause_measures())
    long = _cause_rows(agg, ["airline", "month"]).where(F.col("flights") > 0)
    return long.select(
        "airline",
        "month",
        "cause",
        "minutes",
        "flights",
        (F.col("minutes").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


DELAY_CAUSE_BY_AIRLINE_MONTH_SQL = f"""
WITH r AS (SELECT *, {MONTH_SQL} AS ym FROM flights WHERE CANCELLED = 0),
u AS (
  SELECT AIRLINE AS al, ym, 'AIR_SYSTEM_DELAY' AS cause, AIR_SYSTEM_DELAY AS v FROM r
  UNION ALL SELECT AIRLINE, ym, 'SECURITY_DELAY', SECURITY_DELAY FROM r
  UNION ALL SELECT AIRLINE, ym, 'AIRLINE_DELAY', AIRLINE_DELAY FROM r
  UNION ALL SELECT AIRLINE, ym, 'LATE_AIRCRAFT_DELAY', LATE_AIRCRAFT_DELAY FROM r
  UNION ALL SELECT AIRLINE, ym, 'WEATHER_DELAY', WEATHER_DELAY FROM r),
g AS (SELECT al, ym, cause, CAST(sum(v) AS BIGINT) AS minutes, count(*) AS flights
      FROM u WHERE v > 0 AND ym IS NOT NULL GROUP BY 1, 2, 3)
SELECT al AS airline, ym AS month, cause, minutes, flights,
       CAST(minutes AS DOUBLE) / CAST(sum(minutes) OVER (PARTITION BY al, ym) AS DOUBLE) AS share
FROM g
"""


def delay_cause_minutes_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin: minutes under each delay cause and the late-aircraft share."""
    names = {
        "AIR_SYSTEM_DELAY": "air_system",
        "SECURITY_DELAY": "security",
        "AIRLINE_DELAY": "airline",
        "LATE_AIRCRAFT_DELAY": "late_aircraft",
        "WEATHER_DELAY": "weather",
    }
    sums = [
        F.coalesce(F.sum(F.when(F.col(c) > 0, F.col(c))), F.lit(0)).cast("bigint").alias(n) for c, n in names.items()
    ]
    agg = operated(flights).groupBy(F.col("ORIGIN_AIRPORT").alias("origin")).agg(*sums)
    total = sum(F.col(n) for n in names.values())
    return agg.where(total > 0).withColumn(
        "late_aircraft_share", F.col("late_aircraft").cast("double") / total.cast("double")
    )


DELAY_CAUSE_MINUTES_BY_AIRPORT_SQL = """
WITH a AS (
  SELECT ORIGIN_AIRPORT AS origin,
         CAST(coalesce(sum(AIR_SYSTEM_DELAY) FILTER (WHERE AIR_SYSTEM_DELAY > 0), 0) AS BIGINT) AS air_system,
         CAST(coalesce(sum(SECURITY_DELAY) FILTER (WHERE SECURITY_DELAY > 0), 0) AS BIGINT) AS security,
         CAST(coalesce(sum(AIRLINE_DELAY) FILTER (WHERE AIRLINE_DELAY > 0), 0) AS BIGINT) AS airline,
         CAST(coalesce(sum(LATE_AIRCRAFT_DELAY) FILTER (WHERE LATE_AIRCRAFT_DELAY > 0), 0) AS BIGINT) AS late_aircraft,
         CAST(coalesce(sum(WEATHER_DELAY) FILTER (WHERE WEATHER_DELAY > 0), 0) AS BIGINT) AS weather
  FROM flights WHERE CANCELLED = 0 GROUP BY 1)
SELECT *, CAST(late_aircraft AS DOUBLE) / CAST(air_system + security + airline + late_aircraft + weather AS DOUBLE)
  AS late_aircraft_share
FROM a WHERE air_system + security + airline + late_aircraft + weather > 0
"""


def cancellation_reasons_by_airline(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and reason, with the share of the
    carrier's scheduled flights each reason cancelled; one aggregate pass."""
    rows = flights.where(F.col("CANCELLED").isNotNull())
    agg = rows.groupBy(F.col("AIRLINE").alias("airline"), F.col("CANCELLATION_REASON").alias("reason")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled")
    )
    agg = agg.withColumn("scheduled", F.sum("_rows").over(Window.partitionBy("airline")).cast("bigint"))
    return agg.where(F.col("cancelled") > 0).select(
        "airline", "reason", "cancelled", "scheduled", (F.col("cancelled") / F.col("scheduled")).alias("share")
    )


CANCELLATION_REASONS_BY_AIRLINE_SQL = """
WITH s AS (SELECT AIRLINE, count(*) AS scheduled FROM flights WHERE CANCELLED IS NOT NULL GROUP BY 1),
c AS (SELECT AIRLINE, CANCELLATION_REASON AS reason, count(*) AS cancelled FROM flights WHERE CANCELLED = 1 GROUP BY 1, 2)
SELECT c.AIRLINE AS airline, reason, cancelled, scheduled, CAST(cancelled AS DOUBLE) / scheduled AS share
FROM c JOIN s ON c.AIRLINE IS NOT DISTINCT FROM s.AIRLINE
"""


def diverted_flight_summary(flights: DataFrame) -> DataFrame:
    """Per route with at least one diversion: operated flights, diversions
    and the diversion rate."""
    agg = operated(flights).groupBy(
        F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination")
    ).agg(F.count(F.lit(1)).alias("operated"), F.count_if(F.col("DIVERTED") == 1).alias("diverted"))
    return agg.where(F.col("diverted") > 0).withColumn("rate", F.col("diverted") / F.col("operated"))


DIVERTED_FLIGHT_SUMMARY_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS operated,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       CAST(count(*) FILTER (WHERE DIVERTED = 1) AS DOUBLE) / count(*) AS rate
FROM flights WHERE CANCELLED = 0 GROUP BY 1, 2 HAVING count(*) FILTER (WHERE DIVERTED = 1) > 0
"""


def worst_delays_per_airline(flights: DataFrame, n: int = 5) -> DataFrame:
    """Per carrier, the operated flights with the ``n`` largest arrival
    delays, ties kept (rank = 1 + flights with a strictly larger delay).

    Spark drops the rows beyond rank ``n`` in each task before the shuffle, so
    a busy carrier sends no more than its ties.
    """
    rank = F.rank().over(Window.partitionBy("AIRLINE").orderBy(F.col("ARRIVAL_DELAY").desc()))
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= n)
    return rows.select(
        F.col("AIRLINE").alias("airline"), "rank", "YEAR", "MONTH", "DAY", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ARRIVAL_DELAY"
    )


WORST_DELAYS_PER_AIRLINE_SQL = """
WITH r AS (SELECT *, CAST(rank() OVER (PARTITION BY AIRLINE ORDER BY ARRIVAL_DELAY DESC) AS INTEGER) AS rank
           FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL)
SELECT AIRLINE AS airline, rank, YEAR, MONTH, DAY, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, ARRIVAL_DELAY
FROM r WHERE rank <= 5
"""


def carrier_on_time_trend(flights: DataFrame, drop_points: float = 5.0) -> DataFrame:
    """Month-over-month change of each carrier's on-time arrival rate.

    Per carrier code and month (operated flights with an arrival delay and a
    valid date): arrivals, the on-time rate in percent, the rate of the
    carrier's previous month with data, the change in points, and whether
    the rate fell by ``drop_points`` or more.  The window runs over one
    carrier's months only.
    """
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()).withColumn("month", flight_month())
    agg = rows.where(F.col("month").isNotNull()).groupBy(F.col("AIRLINE").alias("airline"), "month").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("ARRIVAL_DELAY") <= 0).alias("_on_time")
    )
    rate = F.col("_on_time").cast("double") / F.col("arrivals").cast("double") * F.lit(100.0)
    w = Window.partitionBy("airline").orderBy("month")
    rated = agg.withColumn("on_time_pct", rate).withColumn("previous_pct", F.lag("on_time_pct").over(w))
    change = F.col("on_time_pct") - F.col("previous_pct")
    return rated.select(
        "airline",
        "month",
        "arrivals",
        "on_time_pct",
        "previous_pct",
        change.alias("change"),
        F.coalesce(change <= -F.lit(drop_points), F.lit(False)).alias("significant_drop"),
    )


CARRIER_ON_TIME_TREND_SQL = f"""
WITH a AS (
  SELECT AIRLINE AS al, {MONTH_SQL} AS ym, count(*) AS arrivals,
         CAST(count(*) FILTER (WHERE ARRIVAL_DELAY <= 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 AS on_time_pct
  FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL AND {FLIGHT_DATE_SQL} IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(on_time_pct) OVER (PARTITION BY al ORDER BY ym) AS previous_pct FROM a)
SELECT al AS airline, ym AS month, arrivals, on_time_pct, previous_pct, on_time_pct - previous_pct AS change,
       coalesce(on_time_pct - previous_pct <= -5.0, false) AS significant_drop
FROM l
"""


def airline_delay_vs_route_peers(flights: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay beside that of other carriers on the same
    routes in the same months.

    A route and month weighs as much as the carrier's own flights there; where it
    flies alone, its flights are left out.  Flights are summed once per carrier,
    route and month.  The others' mean is the total of the route and month less
    the carrier's own part, so no flight is paired with another.
    """
    rows = operated(flights).select(
        F.col("AIRLINE").alias("airline"), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", flight_month().alias("month"), "ARRIVAL_DELAY"
    ).dropna()
    market = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "month"]
    own = rows.groupBy("airline", *market).agg(F.count(F.lit(1)).alias("n"), F.sum("ARRIVAL_DELAY").alias("minutes"))
    whole = Window.partitionBy(*market)
    own = own.withColumns({"others": F.sum("n").over(whole) - F.col("n"), "other_minutes": F.sum("minutes").over(whole) - F.col("minutes")})
    compared = own.where(F.col("others") > 0).groupBy("airline").agg(
        F.sum("n").alias("flights"),
        F.sum("minutes").alias("minutes"),
        F.sum(F.col("n") * F.col("other_minutes") / F.col("others")).alias("peer_minutes"),
    )
    return compared.select(
        "airline", "flights", (F.col("minutes") / F.col("flights")).alias("mean_delay"), (F.col("peer_minutes") / F.col("flights")).alias("peer_delay")
    )


AIRLINE_DELAY_VS_ROUTE_PEERS_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS id, AIRLINE, ORIGIN_AIRPORT AS o, DESTINATION_AIRPORT AS d, date_trunc('month', {FLIGHT_DATE_SQL}) AS m, ARRIVAL_DELAY
           FROM flights WHERE CANCELLED = 0 AND {FLIGHT_DATE_SQL} IS NOT NULL),
p AS (SELECT a.id, a.AIRLINE, a.ARRIVAL_DELAY, avg(b.ARRIVAL_DELAY) AS peers
      FROM f a JOIN f b ON a.o = b.o AND a.d = b.d AND a.m = b.m AND a.AIRLINE <> b.AIRLINE AND a.ARRIVAL_DELAY IS NOT NULL AND b.ARRIVAL_DELAY IS NOT NULL
      GROUP BY ALL)
SELECT AIRLINE AS airline, count(*) AS flights, avg(ARRIVAL_DELAY) AS mean_delay, avg(peers) AS peer_delay FROM p GROUP BY 1
"""
