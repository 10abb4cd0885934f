"""Aircraft rotations, multi-leg flights, connections and departure times.

The per-aircraft and per-station jobs partition windows by (tail, day) or
(airport, carrier, day): bounded by what one aircraft or one station does in
a day, however large the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions import clock_minutes
from aerolytics.operators.ranking import number_within_groups
from aerolytics.plans.common import dep_clock, dep_delay, distinct_flights, flight_date, operated
from aerolytics.plans.sql import DEP_CLOCK_SQL, DEP_DELAY_SQL, FLIGHT_DATE_SQL


def hub_connection_windows(
    flights: DataFrame,
    min_minutes: int = 45,
    max_minutes: int = 180,
    bucket_minutes: int = 60,
) -> DataFrame:
    """Same-carrier connections per airport and day: pairs of an arrival and
    a later departure whose scheduled clocks are ``min_minutes`` to
    ``max_minutes`` apart (inclusive).

    Pairs are counted, never listed.  Arrivals are bucketed by
    ``bucket_minutes`` of their clock, and each departure is copied into the
    few buckets whose arrivals it can connect with (at most
    ``(max - min) / bucket + 2``); per station, carrier, day and bucket a
    range window then counts, for each arrival, the departures in
    ``[t + min, t + max]``.  The buckets split even a very busy
    station-carrier-day into small independent partitions.  A flight that departs from and arrives at the same
    airport is removed from its own count.
    """
    rows = operated(distinct_flights(flights)).where(F.col("AIRLINE").isNotNull())
    rows = rows.select(
        "AIRLINE",
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
        flight_date().alias("date"),
        clock_minutes("SCHEDULED_ARRIVAL", allow_24_with_minutes=True).alias("arr"),
        dep_clock(allow_24_with_minutes=True).alias("dep"),
    ).where(F.col("date").isNotNull())
    first = F.ceil((F.col("dep") - F.lit(max_minutes + bucket_minutes - 1)) / bucket_minutes).cast("long")
    last = F.floor((F.col("dep") - F.lit(min_minutes)) / bucket_minutes).cast("long")
    own = (F.col("ORIGIN_AIRPORT") == F.col("DESTINATION_AIRPORT")) & (F.col("dep") - F.col("arr")).between(min_minutes, max_minutes)

    def event(airport: str, t: str, bucket: Column, is_arrival: int, self_pair: Column) -> Column:
        return F.struct(
            F.col(airport).alias("airport"),
            F.col(t).alias("t"),
            bucket.alias("bucket"),
            F.lit(is_arrival).alias("is_arrival"),
            self_pair.alias("self_pair"),
        )

    # one row gives its arrival and the copies of its departure, so flights are read once
    arrival = F.array(event("DESTINATION_AIRPORT", "arr", F.floor(F.col("arr") / bucket_minutes).cast("long"), 1, F.when(own, 1).otherwise(0)))
    buckets = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    departures = F.transform(buckets, lambda bucket: event("ORIGIN_AIRPORT", "dep", bucket, 0, F.lit(0)))
    events = rows.select(F.col("AIRLINE").alias("airline"), "date", F.inline(F.concat(arrival, departures)))
    events = events.where(F.col("airport").isNotNull() & F.col("t").isNotNull())
    w = Window.partitionBy("airport", "airline", "date", "bucket").orderBy("t").rangeBetween(min_minutes, max_minutes)
    counted = events.withColumn("later_departures", F.sum(1 - F.col("is_arrival")).over(w))
    connected = counted.where((F.col("is_arrival") == 1) & (F.col("later_departures") > F.col("self_pair")))
    return connected.groupBy("airport", "airline", "date").agg(
        F.sum(F.col("later_departures") - F.col("self_pair")).cast("bigint").alias("connections")
    )


HUB_CONNECTION_WINDOWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flights),
r AS (
  SELECT row_number() OVER () AS rid, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, {FLIGHT_DATE_SQL} AS date,
         CASE WHEN SCHEDULED_ARRIVAL >= 0 AND SCHEDULED_ARRIVAL % 100 < 60 AND SCHEDULED_ARRIVAL // 100 <= 24
              THEN SCHEDULED_ARRIVAL // 100 * 60 + SCHEDULED_ARRIVAL % 100 END AS arr,
         CASE WHEN regexp_full_match(trim(SCHEDULED_DEPARTURE), '[0-9]{{1,4}}')
               AND CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) % 100 < 60
               AND CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) // 100 <= 24
              THEN CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) // 100 * 60 + CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) % 100 END AS dep
  FROM d WHERE CANCELLED = 0 AND AIRLINE IS NOT NULL)
SELECT a.DESTINATION_AIRPORT AS airport, a.AIRLINE AS airline, a.date, count(*) AS connections
FROM r a JOIN r b ON b.ORIGIN_AIRPORT = a.DESTINATION_AIRPORT AND b.AIRLINE = a.AIRLINE AND b.date = a.date
  AND b.dep - a.arr BETWEEN 45 AND 180 AND a.rid <> b.rid
WHERE a.date IS NOT NULL AND a.arr IS NOT NULL AND b.dep IS NOT NULL
GROUP BY 1, 2, 3
"""


def multi_leg_flight_numbers(flights: DataFrame) -> DataFrame:
    """Flight numbers a carrier flies as two or more legs on one day, with the
    leg count, the first leg's origin and the last leg's destination."""
    rows = operated(distinct_flights(flights)).where(
        F.col("AIRLINE").isNotNull() & F.col("FLIGHT_NUMBER").isNotNull()
    )
    rows = rows.select(
        "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", flight_date().alias("date"), dep_clock().alias("clock")
    ).where(F.col("date").isNotNull() & F.col("clock").isNotNull())
    order = F.struct(
        "clock",
        F.coalesce(F.col("ORIGIN_AIRPORT").isNotNull().cast("int"), F.lit(0)).alias("o_set"),
        "ORIGIN_AIRPORT",
        F.col("DESTINATION_AIRPORT").isNotNull().cast("int").alias("d_set"),
        "DESTINATION_AIRPORT",
    )
    agg = rows.groupBy(F.col("AIRLINE").alias("airline"), F.col("FLIGHT_NUMBER").alias("flight_number"), "date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by("ORIGIN_AIRPORT", order).alias("first_origin"),
        F.max_by("DESTINATION_AIRPORT", order).alias("last_destination"),
    )
    return agg.where(F.col("legs") >= 2)


MULTI_LEG_FLIGHT_NUMBERS_SQL = f"""
WITH r AS (
  SELECT AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, {FLIGHT_DATE_SQL} AS date, {DEP_CLOCK_SQL} AS clock
  FROM (SELECT DISTINCT * FROM flights) d
  WHERE CANCELLED = 0 AND AIRLINE IS NOT NULL AND FLIGHT_NUMBER IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, date
             ORDER BY clock, ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST) AS a,
            row_number() OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, date
             ORDER BY clock DESC, ORIGIN_AIRPORT DESC NULLS LAST, DESTINATION_AIRPORT DESC NULLS LAST) AS z,
            count(*) OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, date) AS legs
  FROM r WHERE date IS NOT NULL AND clock IS NOT NULL)
SELECT AIRLINE AS airline, FLIGHT_NUMBER AS flight_number, date, max(legs) AS legs,
       max(CASE WHEN a = 1 THEN ORIGIN_AIRPORT END) AS first_origin,
       max(CASE WHEN z = 1 THEN DESTINATION_AIRPORT END) AS last_destination
FROM k WHERE legs >= 2 GROUP BY 1, 2, 3
"""


def rotation_legs(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs per day, numbered by scheduled clock, then flight
    number, airports, departure and arrival delay (ascending, NULL first), with
    ``legs``, the number of legs of that day.

    Rows equal in all of these are interchangeable in the output, so the
    numbering is deterministic.  The hours of an aircraft-day are numbered
    apart, so a placeholder registration isn't the work of one task.
    """
    rows = operated(distinct_flights(flights)).where(F.col("TAIL_NUMBER").isNotNull())
    rows = rows.select(
        F.col("TAIL_NUMBER").alias("tail_number"),
        flight_date().alias("date"),
        dep_clock().alias("clock"),
        "FLIGHT_NUMBER",
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
        dep_delay().alias("dep_delay"),
        "ARRIVAL_DELAY",
    ).where(F.col("date").isNotNull() & F.col("clock").isNotNull())
    order = [
        F.col(c).asc_nulls_first()
        for c in ["clock", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "dep_delay", "ARRIVAL_DELAY"]
    ]
    return number_within_groups(
        rows,
        ["tail_number", "date"],
        F.floor(F.col("clock") / 60),
        order,
        "leg_no",
        "ARRIVAL_DELAY",
        "prev_arrival_delay",
        "legs",
    )


def aircraft_rotation_delays(flights: DataFrame) -> DataFrame:
    """Every leg of every aircraft-day with the previous leg's arrival delay
    beside its own departure delay."""
    return rotation_legs(flights).select(
        "tail_number",
        "date",
        "leg_no",
        "FLIGHT_NUMBER",
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
        "dep_delay",
        "ARRIVAL_DELAY",
        "prev_arrival_delay",
    )


AIRCRAFT_ROTATION_DELAYS_SQL = f"""
WITH r AS (
  SELECT TAIL_NUMBER AS tail_number, {FLIGHT_DATE_SQL} AS date, {DEP_CLOCK_SQL} AS clock, FLIGHT_NUMBER,
         ORIGIN_AIRPORT, DESTINATION_AIRPORT, {DEP_DELAY_SQL} AS dep_delay, ARRIVAL_DELAY
  FROM (SELECT DISTINCT * FROM flights) d WHERE CANCELLED = 0 AND TAIL_NUMBER IS NOT NULL),
k AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS leg_no, lag(ARRIVAL_DELAY) OVER w AS prev_arrival_delay
  FROM r WHERE date IS NOT NULL AND clock IS NOT NULL
  WINDOW w AS (PARTITION BY tail_number, date ORDER BY clock NULLS FIRST, FLIGHT_NUMBER NULLS FIRST,
               ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST, dep_delay NULLS FIRST, ARRIVAL_DELAY NULLS FIRST))
SELECT tail_number, date, leg_no, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, dep_delay, ARRIVAL_DELAY,
       prev_arrival_delay
FROM k
"""


def late_aircraft_chains(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per aircraft-day, the longest run of consecutive late arrivals (2 or
    more) and the leg where the first such run starts.

    Runs are found without another ordered pass: for late legs, leg number
    minus the rank among the day's late legs is constant along a run.  The day's
    leg count is part of its key, so it needs no join.
    """
    day = ["tail_number", "date", "legs"]
    late = rotation_legs(flights).where(F.col("ARRIVAL_DELAY") >= late_minutes).select(*day, "leg_no")
    ranked = number_within_groups(late, day, F.floor(F.col("leg_no") / 1000), [F.col("leg_no").asc()], "late_no")
    runs = ranked.groupBy(*day, (F.col("leg_no") - F.col("late_no")).alias("run_id")).agg(
        F.count(F.lit(1)).cast("int").alias("run_length"), F.min("leg_no").alias("start")
    )
    best = runs.where(F.col("run_length") >= 2).groupBy(*day).agg(
        F.max(F.struct("run_length", (-F.col("start")).alias("neg_start"))).alias("best")
    )
    return best.select(
        "tail_number",
        "date",
        "legs",
        F.col("best.run_length").alias("longest_run"),
        (-F.col("best.neg_start")).cast("int").alias("run_start"),
    )


LATE_AIRCRAFT_CHAINS_SQL = f"""
WITH legs AS ({AIRCRAFT_ROTATION_DELAYS_SQL}),
l AS (SELECT *, coalesce(ARRIVAL_DELAY >= 15, false) AS late, count(*) OVER (PARTITION BY tail_number, date) AS legs FROM legs),
g AS (SELECT *, leg_no - row_number() OVER (PARTITION BY tail_number, date ORDER BY leg_no) AS run_id FROM l WHERE late),
runs AS (SELECT tail_number, date, run_id, count(*) AS run_length, min(leg_no) AS start, max(legs) AS legs FROM g GROUP BY 1, 2, 3),
best AS (SELECT *, row_number() OVER (PARTITION BY tail_number, date ORDER BY run_length DESC, start) AS k FROM runs)
SELECT tail_number, date, CAST(legs AS BIGINT) AS legs, CAST(run_length AS INTEGER) AS longest_run,
       CAST(start AS INTEGER) AS run_start
FROM best WHERE k = 1 AND run_length >= 2
"""


def departures_with_inbound(flights: DataFrame) -> DataFrame:
    """Distinct operated flights with a valid date, each with ``inherited``: the
    minutes of its departure delay that its aircraft had arrived late.

    That is the smaller of the delay and the arrival delay of the leg before, if
    the aircraft's day has one that ended where this flight begins.  Legs are
    ordered as in ``rotation_legs``.  Flights without aircraft or scheduled clock
    have no leg before them.
    """
    rows = operated(distinct_flights(flights)).select(
        F.col("AIRLINE").alias("airline"),
        F.col("TAIL_NUMBER").alias("tail_number"),
        flight_date().alias("date"),
        dep_clock().alias("clock"),
        "FLIGHT_NUMBER",
        F.col("ORIGIN_AIRPORT").alias("origin"),
        F.col("DESTINATION_AIRPORT").alias("destination"),
        dep_delay().alias("dep_delay"),
        "ARRIVAL_DELAY",
        F.struct(F.col("DESTINATION_AIRPORT").alias("at"), F.col("ARRIVAL_DELAY").alias("late")).alias("landed"),
    ).where(F.col("date").isNotNull())
    known = F.col("tail_number").isNotNull() & F.col("clock").isNotNull()
    order = [F.col(c).asc_nulls_first() for c in ["clock", "FLIGHT_NUMBER", "origin", "destination", "dep_delay", "ARRIVAL_DELAY", "airline"]]
    legs = number_within_groups(rows.where(known), ["tail_number", "date"], F.floor(F.col("clock") / 60), order, "leg_no", "landed", "before")
    alone = rows.where(~known).withColumns({"leg_no": F.lit(None).cast("int"), "before": F.lit(None).cast(rows.schema["landed"].dataType)})
    late = F.when((F.col("before.at") == F.col("origin")) & (F.col("before.late") > 0) & (F.col("dep_delay") > 0), F.least("dep_delay", "before.late"))
    return legs.unionByName(alone).withColumn("inherited", F.coalesce(late, F.lit(0))).drop("landed", "before")


def origin_delay_propagation(flights: DataFrame) -> DataFrame:
    """Per airport and day, the minutes of departure delay, how many of them came in
    with late aircraft, and their share."""
    late = departures_with_inbound(flights).where((F.col("dep_delay") > 0) & F.col("origin").isNotNull())
    minutes = late.groupBy("origin", "date").agg(F.sum("dep_delay").alias("delay_minutes"), F.sum("inherited").alias("inbound_minutes"))
    return minutes.withColumn("share", F.col("inbound_minutes") / F.col("delay_minutes"))


ORIGIN_DELAY_PROPAGATION_SQL = f"""
WITH r AS (
  SELECT TAIL_NUMBER, {FLIGHT_DATE_SQL} AS date, {DEP_CLOCK_SQL} AS clock, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
         {DEP_DELAY_SQL} AS dep_delay, ARRIVAL_DELAY
  FROM (SELECT DISTINCT * FROM rotation_flights) d WHERE CANCELLED = 0),
k AS (
  SELECT *, lag(DESTINATION_AIRPORT) OVER w AS landed_at, lag(ARRIVAL_DELAY) OVER w AS landed_late
  FROM r WHERE date IS NOT NULL AND clock IS NOT NULL AND TAIL_NUMBER IS NOT NULL
  WINDOW w AS (PARTITION BY TAIL_NUMBER, date ORDER BY clock, FLIGHT_NUMBER NULLS FIRST, ORIGIN_AIRPORT NULLS FIRST,
               DESTINATION_AIRPORT NULLS FIRST, dep_delay NULLS FIRST, ARRIVAL_DELAY NULLS FIRST)),
a AS (
  SELECT ORIGIN_AIRPORT, date, dep_delay,
         CASE WHEN landed_at = ORIGIN_AIRPORT AND landed_late > 0 THEN least(dep_delay, landed_late) ELSE 0 END AS inherited FROM k
  UNION ALL
  SELECT ORIGIN_AIRPORT, date, dep_delay, 0 FROM r WHERE date IS NOT NULL AND (clock IS NULL OR TAIL_NUMBER IS NULL))
SELECT ORIGIN_AIRPORT AS origin, date, CAST(sum(dep_delay) AS BIGINT) AS delay_minutes, CAST(sum(inherited) AS BIGINT) AS inbound_minutes,
       sum(inherited) / sum(dep_delay) AS share
FROM a WHERE dep_delay > 0 AND ORIGIN_AIRPORT IS NOT NULL GROUP BY 1, 2
"""


def ground_buffer_savings(flights: DataFrame, buffers: tuple[int, ...] = (5, 10, 15, 30)) -> DataFrame:
    """Per carrier, the minutes of departure delay that longer stops would save.

    With ``buffer`` more minutes on the ground, a flight makes up for that much of
    what its aircraft was late, and for what the leg before had saved already:
    saved = min(inherited, buffer + saved before).  Written out, that is the
    smallest inherited + buffer * (legs since then) of the day so far, so one
    running minimum for each buffer replaces a walk from leg to leg.
    """
    so_far = Window.partitionBy("tail_number", "date").orderBy("leg_no").rowsBetween(Window.unboundedPreceding, 0)
    legs = departures_with_inbound(flights)
    known = legs.where(F.col("leg_no").isNotNull())
    saved = {f"saved_{b}": F.min(F.col("inherited") - b * F.col("leg_no")).over(so_far) + b * F.col("leg_no") for b in buffers}
    alone = legs.where(F.col("leg_no").isNull()).withColumns({name: F.lit(0) for name in saved})
    late = known.withColumns(saved).unionByName(alone).where(F.col("dep_delay") > 0)
    sums = late.groupBy("airline").agg(F.sum("dep_delay").alias("delay_minutes"), *(F.sum(name).alias(name) for name in saved))
    each = F.array(*(F.struct(F.lit(b).alias("buffer"), F.col(f"saved_{b}").alias("saved_minutes")) for b in buffers))
    rows = sums.select("airline", "delay_minutes", F.inline(each))
    return rows.select("airline", "buffer", "delay_minutes", "saved_minutes", (F.col("saved_minutes") / F.col("delay_minutes")).alias("share"))


GROUND_BUFFER_SAVINGS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT AIRLINE, TAIL_NUMBER, {FLIGHT_DATE_SQL} AS date, {DEP_CLOCK_SQL} AS clock, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
         {DEP_DELAY_SQL} AS dep_delay, ARRIVAL_DELAY
  FROM (SELECT DISTINCT * FROM rotation_flights) d WHERE CANCELLED = 0),
k AS (
  SELECT *, row_number() OVER w AS leg, lag(DESTINATION_AIRPORT) OVER w AS landed_at, lag(ARRIVAL_DELAY) OVER w AS landed_late
  FROM r WHERE date IS NOT NULL AND clock IS NOT NULL AND TAIL_NUMBER IS NOT NULL
  WINDOW w AS (PARTITION BY TAIL_NUMBER, date ORDER BY clock, FLIGHT_NUMBER NULLS FIRST, ORIGIN_AIRPORT NULLS FIRST,
               DESTINATION_AIRPORT NULLS FIRST, dep_delay NULLS FIRST, ARRIVAL_DELAY NULLS FIRST, AIRLINE NULLS FIRST)),
i AS (
  SELECT AIRLINE, TAIL_NUMBER, date, leg, dep_delay,
         CASE WHEN landed_at = ORIGIN_AIRPORT AND landed_late > 0 AND dep_delay > 0 THEN least(dep_delay, landed_late) ELSE 0 END AS inherited
  FROM k),
b AS (SELECT unnest([5, 10, 15, 30]) AS buffer),
s AS (
  SELECT i.*, buffer, 0 AS saved FROM i, b WHERE leg = 1
  UNION ALL
  SELECT i.*, s.buffer, least(i.inherited, s.buffer + s.saved)
  FROM s JOIN i ON i.TAIL_NUMBER = s.TAIL_NUMBER AND i.date = s.date AND i.leg = s.leg + 1),
a AS (
  SELECT AIRLINE, buffer, dep_delay, saved FROM s
  UNION ALL
  SELECT AIRLINE, buffer, dep_delay, 0 FROM r, b WHERE date IS NOT NULL AND (clock IS NULL OR TAIL_NUMBER IS NULL))
SELECT AIRLINE AS airline, CAST(buffer AS INTEGER) AS buffer, CAST(sum(dep_delay) AS BIGINT) AS delay_minutes,
       CAST(sum(saved) AS BIGINT) AS saved_minutes, sum(saved) / sum(dep_delay) AS share
FROM a WHERE dep_delay > 0 GROUP BY 1, 2
"""


def departure_timestamps(flights: DataFrame) -> DataFrame:
    """Scheduled and actual departure timestamps (no time zone) per flights
    row; '2400' is the midnight that ends the day."""
    minutes = dep_clock()
    day_start = flight_date().cast("timestamp_ntz")
    scheduled = F.timestamp_add("MINUTE", minutes, day_start)
    delay = dep_delay()
    return flights.select(
        "YEAR",
        "MONTH",
        "DAY",
        "AIRLINE",
        "FLIGHT_NUMBER",
        "ORIGIN_AIRPORT",
        "SCHEDULED_DEPARTURE",
        scheduled.alias("scheduled_at"),
        delay.alias("dep_delay"),
        F.timestamp_add("MINUTE", delay, scheduled).alias("departed_at"),
    )


DEPARTURE_TIMESTAMPS_SQL = f"""
WITH r AS (SELECT *, {DEP_CLOCK_SQL} AS clock, {DEP_DELAY_SQL} AS d, {FLIGHT_DATE_SQL} AS fd FROM flights)
SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE,
       CAST(fd AS TIMESTAMP) + to_minutes(clock) AS scheduled_at, d AS dep_delay,
       CAST(fd AS TIMESTAMP) + to_minutes(clock) + to_minutes(d) AS departed_at
FROM r
"""


def aircraft_turnaround_minutes(flights: DataFrame, short_minutes: int = 30) -> DataFrame:
    """Ground time of aircraft between consecutive legs, per airport.

    Legs of one aircraft and day are ordered by scheduled departure clock
    (then scheduled arrival, flight number and airports); a turn is a leg
    that departs from the airport where the aircraft's previous leg arrived,
    and its ground time is the scheduled departure minus the previous leg's
    scheduled arrival (turns across midnight, with a negative difference,
    are left out).  Per airport: turns, mean, minimum and maximum minutes,
    and turns shorter than ``short_minutes``.
    """
    rows = operated(distinct_flights(flights)).where(F.col("TAIL_NUMBER").isNotNull())
    rows = rows.select(
        F.col("TAIL_NUMBER").alias("tail_number"),
        flight_date().alias("date"),
        dep_clock().alias("dep"),
        clock_minutes("SCHEDULED_ARRIVAL", allow_24_with_minutes=False).alias("arr"),
        "FLIGHT_NUMBER",
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
    ).where(F.col("date").isNotNull() & F.col("dep").isNotNull())
    rows = rows.withColumn("_arrived", F.struct(F.col("DESTINATION_AIRPORT").alias("at"), F.col("arr").alias("arr")))
    order = [F.col(c).asc_nulls_first() for c in ["dep", "arr", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]]
    legs = number_within_groups(
        rows,
        ["tail_number", "date"],
        F.floor(F.col("dep") / 60),
        order,
        "leg_no",
        "_arrived",
        "_previous",
    )
    turns = legs.where(
        (F.col("_previous.at") == F.col("ORIGIN_AIRPORT")) & F.col("_previous.arr").isNotNull()
    ).select(F.col("ORIGIN_AIRPORT").alias("airport"), (F.col("dep") - F.col("_previous.arr")).alias("minutes"))
    turns = turns.where(F.col("minutes") >= 0)
    return turns.groupBy("airport").agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg("minutes").alias("mean_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count_if(F.col("minutes") < short_minutes).alias("short_turns"),
    )


AIRCRAFT_TURNAROUND_MINUTES_SQL = f"""
WITH r AS (
  SELECT TAIL_NUMBER AS tail_number, {FLIGHT_DATE_SQL} AS date, {DEP_CLOCK_SQL} AS dep,
         CASE WHEN SCHEDULED_ARRIVAL >= 0 AND SCHEDULED_ARRIVAL % 100 <= 59
                   AND (SCHEDULED_ARRIVAL // 100 < 24 OR SCHEDULED_ARRIVAL = 2400)
              THEN SCHEDULED_ARRIVAL // 100 * 60 + SCHEDULED_ARRIVAL % 100 END AS arr,
         FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT
  FROM (SELECT DISTINCT * FROM flights) d WHERE CANCELLED = 0 AND TAIL_NUMBER IS NOT NULL),
k AS (
  SELECT *, lag(DESTINATION_AIRPORT) OVER w AS prev_at, lag(arr) OVER w AS prev_arr
  FROM r WHERE date IS NOT NULL AND dep IS NOT NULL
  WINDOW w AS (PARTITION BY tail_number, date ORDER BY dep NULLS FIRST, arr NULLS FIRST, FLIGHT_NUMBER NULLS FIRST,
               ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST)),
t AS (SELECT ORIGIN_AIRPORT AS airport, dep - prev_arr AS minutes FROM k
      WHERE prev_at = ORIGIN_AIRPORT AND prev_arr IS NOT NULL AND dep - prev_arr >= 0)
SELECT airport, count(*) AS turns, avg(minutes) AS mean_minutes, CAST(min(minutes) AS INTEGER) AS min_minutes,
       CAST(max(minutes) AS INTEGER) AS max_minutes, count(*) FILTER (WHERE minutes < 30) AS short_turns
FROM t GROUP BY 1
"""
