"""Streaming jobs over the flight status feed.

The feed is read with Structured Streaming's file source.  The first job,
``deduplicate_events``, turns it into a clean events table: redelivered
messages (same ``event_id``) collapse to the copy received first, and each
micro-batch is written to its own folder exactly once, so a restart resumes
without loss or repeats.  The other jobs stream from that clean table, which
spares every one of them its own deduplication state.

All jobs run with the ``availableNow`` trigger by default (process what has
arrived, then stop); pass ``trigger`` to keep them running.  Their progress
lives in ``state_dir``; rerunning with the same folder resumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aerolytics.streaming.sinks import (
    append_batch,
    append_changes,
    batch_committed,
    batch_glob,
    overwrite_table,
    read_batches,
    read_last_batch,
    read_latest,
)

FLIGHT_KEY = ["airline", "flight_number", "flight_date", "origin"]
BOARD_TYPES = ["DEPARTED", "ARRIVED", "CANCELLED", "DIVERTED"]
CAUSE_FIELDS = ["air_system", "security", "airline", "late_aircraft", "weather"]


def feed_schema(spark: SparkSession, source: str) -> StructType:
    """Schema of the feed files (read from their footers, no data scan)."""
    return spark.read.parquet(source).schema


def read_feed(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, state_dir: str, trigger: dict | None) -> None:
    """Start a query; with a one-off trigger (the default) wait until it has
    processed everything that has arrived."""
    options = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", state_dir).trigger(**options).start()
    if options.get("availableNow") or options.get("once"):
        query.awaitTermination()


# --- clean events ---------------------------------------------------------------------


def first_copies(batch: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first.

    An aggregate (``min_by`` on the arrival time), so copies of one event
    are combined inside each map task before the shuffle, however many
    copies a single event has.
    """
    columns = batch.columns
    firsts = batch.groupBy("event_id").agg(F.min_by(F.struct(*columns), F.col("received_at")).alias("_first"))
    return firsts.select(*[F.col("_first")[c].alias(c) for c in columns])


def deduplicate_events(
    spark: SparkSession,
    source: str,
    clean_table: str,
    state_dir: str,
    redelivery_horizon: dt.timedelta | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Stream the feed into ``clean_table`` with each event_id once.

    Per micro-batch: keep the earliest copy of each event, drop events
    already stored by earlier batches (a left anti join on ``event_id``),
    and write the rest to the batch's own folder unless that folder is
    already committed.  Only stored ids inside the batch's own id range can
    match, and that range filter reaches the Parquet scan: event ids grow
    with time, so the statistics of older files exclude them and the check
    reads little beyond recent files.  With ``redelivery_horizon`` the stored
    events are also checked back only that far before the batch's first
    message.
    """
    schema = feed_schema(spark, source)
    columns = schema.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, clean_table, batch_id):
            return
        first = first_copies(batch).persist()
        try:
            bounds = first.agg(F.min("event_id"), F.max("event_id"), F.min("received_at")).first()
            stored = read_batches(spark, clean_table, schema)
            if bounds[0] is not None:
                stored = stored.where(F.col("event_id").between(bounds[0], bounds[1]))
            if redelivery_horizon is not None and bounds[2] is not None:
                stored = stored.where(F.col("received_at") >= F.lit(bounds[2] - redelivery_horizon))
            fresh = first.join(stored.select("event_id"), "event_id", "left_anti").select(*columns)
            append_batch(fresh, clean_table, batch_id)
        finally:
            first.unpersist()

    stream = read_feed(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), state_dir, trigger)


def read_clean_events(spark: SparkSession, clean_table: str, schema: StructType) -> DataFrame:
    return read_batches(spark, clean_table, schema)


def _clean_stream(spark: SparkSession, clean_table: str, schema: StructType) -> DataFrame:
    return read_feed(spark, batch_glob(clean_table), schema)


# --- current status per flight ---------------------------------------------------------

STATUS_SCHEMA = StructType(
    [
        StructField("airline", StringType()),
        StructField("flight_number", IntegerType()),
        StructField("origin", StringType()),
        StructField("status", StringType()),
        StructField("status_time", TimestampNTZType()),
        StructField("dep_delay", IntegerType()),
        StructField("arr_delay", IntegerType()),
        StructField("events", LongType()),
        StructField("flight_date", DateType()),
    ]
)


def flight_status_latest(
    spark: SparkSession, clean_table: str, schema: StructType, status_table: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Maintain one status row per flight, upserted as events arrive.

    A streaming aggregate per flight keeps the latest event by
    (event_time, received_at, event_id) and the latest DEPARTED and ARRIVED
    events, so a late message still wins if it is later by event time.
    Each micro-batch adds the new rows of the flights it changed.
    """
    timed = F.col("event_time").isNotNull()

    def latest(kind: str | None, value: str):
        cond = timed if kind is None else timed & (F.col("event_type") == kind)
        return F.max(F.when(cond, F.struct("event_time", "received_at", "event_id", F.col(value).alias("v"))))

    events = _clean_stream(spark, clean_table, schema)
    agg = events.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        latest(None, "event_type").alias("last"),
        latest("DEPARTED", "delay_minutes").alias("dep"),
        latest("ARRIVED", "delay_minutes").alias("arr"),
    )
    rows = agg.where(F.col("last").isNotNull()).select(
        "airline",
        "flight_number",
        "origin",
        F.col("last.v").alias("status"),
        F.col("last.event_time").alias("status_time"),
        F.col("dep.v").alias("dep_delay"),
        F.col("arr.v").alias("arr_delay"),
        "events",
        "flight_date",
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, status_table, batch_id)

    _run(rows.writeStream.outputMode("update").foreachBatch(process), state_dir, trigger)


def read_status(spark: SparkSession, status_table: str) -> DataFrame:
    t = read_latest(spark, status_table, STATUS_SCHEMA, FLIGHT_KEY)
    return t.select("airline", "flight_number", "flight_date", "origin", "status", "status_time", "dep_delay", "arr_delay", "events")


# --- hourly departure delays -----------------------------------------------------------

#: Sums from which a window's figures follow.
HOURLY_SCHEMA = StructType(
    [
        StructField("origin", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("departures", LongType()),
        StructField("delays", LongType()),
        StructField("delay_minutes", LongType()),
    ]
)


def _windows(parts: DataFrame) -> DataFrame:
    """Add up the parts of each window."""
    return parts.groupBy("origin", "window_start").agg(*(F.sum(c).alias(c) for c in ("departures", "delays", "delay_minutes")))


def _accepted_departures(events: DataFrame, allowed_lateness_hours: int) -> DataFrame:
    """DEPARTED messages with an event time, received at most the allowed
    lateness after it."""
    return events.where(
        (F.col("event_type") == "DEPARTED")
        & F.col("event_time").isNotNull()
        & (F.col("received_at") <= F.col("event_time") + F.make_interval(hours=F.lit(allowed_lateness_hours)))
    )


def hourly_departure_delays(
    spark: SparkSession,
    clean_table: str,
    schema: StructType,
    out_table: str,
    state_dir: str,
    allowed_lateness_hours: int = 2,
    trigger: dict | None = None,
) -> None:
    """Departures and mean departure delay per origin and event-time hour.

    A DEPARTED message counts only if it was received at most
    ``allowed_lateness_hours`` after its event time.  So a window is final once the
    feed has got to that long after its end, by the time of receipt; the senders'
    clocks, which may run ahead, close nothing.  Then it is written to
    ``out_table``, once.  Only windows that are still open are carried from one
    batch to the next, in ``<out_table>-open``.
    """
    open_table = f"{out_table.rstrip('/')}-open"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, open_table, batch_id):
            return
        received = batch.agg(F.max("received_at")).first()[0]
        departures = _accepted_departures(batch, allowed_lateness_hours).select(
            "origin",
            F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"),
            F.lit(1).cast("long").alias("departures"),
            F.col("delay_minutes").isNotNull().cast("long").alias("delays"),
            F.coalesce("delay_minutes", F.lit(0)).cast("long").alias("delay_minutes"),
        )
        carried = read_last_batch(spark, open_table, HOURLY_SCHEMA, before=batch_id)
        windows = _windows(carried.unionByName(_windows(departures))).persist()
        try:
            final = F.lit(False)
            if received is not None:
                final = F.col("window_start") + F.make_interval(hours=F.lit(1 + allowed_lateness_hours)) < F.lit(received).cast("timestamp_ntz")
            append_batch(windows.where(final), out_table, batch_id)
            append_batch(windows.where(~final), open_table, batch_id)
        finally:
            windows.unpersist()

    _run(_clean_stream(spark, clean_table, schema).writeStream.foreachBatch(process), state_dir, trigger)


def read_hourly(spark: SparkSession, out_table: str) -> DataFrame:
    """Every window so far, those that are still open included."""
    still_open = read_last_batch(spark, f"{out_table.rstrip('/')}-open", HOURLY_SCHEMA)
    windows = _windows(read_batches(spark, out_table, HOURLY_SCHEMA).unionByName(still_open))
    mean = F.try_divide(F.col("delay_minutes").cast("double"), F.col("delays").cast("double"))
    return windows.select("origin", "window_start", "departures", mean.alias("mean_delay"))


# --- live departure board --------------------------------------------------------------

BOARD_SCHEMA = StructType(
    [
        StructField("origin", StringType()),
        StructField("departed", LongType()),
        StructField("arrived", LongType()),
        StructField("cancelled", LongType()),
        StructField("diverted", LongType()),
        StructField("flight_date", DateType()),
    ]
)


def airport_daily_board(
    spark: SparkSession, clean_table: str, schema: StructType, board_table: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Per origin and flight date, the number of distinct flights that have
    departed, arrived, been cancelled or diverted so far."""
    events = _clean_stream(spark, clean_table, schema).where(F.col("event_type").isin(BOARD_TYPES))
    firsts = events.dropDuplicates(FLIGHT_KEY + ["event_type"])
    agg = firsts.groupBy("origin", "flight_date").agg(
        *[F.count_if(F.col("event_type") == t).alias(t.lower()) for t in BOARD_TYPES]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, board_table, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(process), state_dir, trigger)


def read_board(spark: SparkSession, board_table: str) -> DataFrame:
    t = read_latest(spark, board_table, BOARD_SCHEMA, ["origin", "flight_date"])
    return t.select("origin", "flight_date", "departed", "arrived", "cancelled", "diverted")


# --- late-message quarantine -----------------------------------------------------------

QUARANTINE_COLUMNS = ["event_id", "event_type", "event_time", "received_at", "lateness_seconds", "reason"]


def quarantine_late_events(
    spark: SparkSession,
    clean_table: str,
    schema: StructType,
    quarantine_table: str,
    live_table: str,
    state_dir: str,
    allowed_lateness_hours: int = 2,
    trigger: dict | None = None,
) -> None:
    """Route events without an event time, or received more than
    ``allowed_lateness_hours`` after it, to ``quarantine_table``; pass every other
    event on unchanged to ``live_table``."""
    lateness = F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at"))
    reason = F.when(F.col("event_time").isNull(), "no_event_time").when(
        F.col("received_at") > F.col("event_time") + F.make_interval(hours=F.lit(allowed_lateness_hours)), "late"
    )
    events = _clean_stream(spark, clean_table, schema).withColumn("reason", reason).withColumn(
        "lateness_seconds", lateness
    )
    columns = schema.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_table, batch_id)
            append_batch(batch.where(F.col("reason").isNull()).select(*columns), live_table, batch_id)
        finally:
            batch.unpersist()

    _run(events.writeStream.foreachBatch(process), state_dir, trigger)


QUARANTINE_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("lateness_seconds", LongType()),
        StructField("reason", StringType()),
    ]
)


# --- delay-notice alerts ---------------------------------------------------------------

ALERT_COLUMNS = FLIGHT_KEY + ["event_id", "event_time", "received_at", "delay_minutes"]


def delay_notice_alerts(
    spark: SparkSession,
    clean_table: str,
    schema: StructType,
    alerts_table: str,
    state_dir: str,
    min_delay: int = 60,
    trigger: dict | None = None,
) -> None:
    """One alert per flight, for its first DELAY_NOTICE (by received_at, then
    event_id) announcing ``min_delay`` minutes or more; flights already
    alerted in earlier batches raise no further alert."""
    alert_schema = StructType([schema[c] for c in ALERT_COLUMNS])
    notices = _clean_stream(spark, clean_table, schema).where(
        (F.col("event_type") == "DELAY_NOTICE") & (F.col("delay_minutes") >= min_delay)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, alerts_table, batch_id):
            return
        first = batch.groupBy(*FLIGHT_KEY).agg(
            F.min_by(F.struct(*ALERT_COLUMNS), F.struct("received_at", "event_id")).alias("_first")
        ).select(*[F.col("_first")[c].alias(c) for c in ALERT_COLUMNS])
        raised = read_batches(spark, alerts_table, alert_schema).select(*FLIGHT_KEY)
        append_batch(first.join(raised, FLIGHT_KEY, "left_anti"), alerts_table, batch_id)

    _run(notices.writeStream.foreachBatch(process), state_dir, trigger)


# --- delay notices and departures ------------------------------------------------------

NOTICE_SCHEMA = StructType(
    [
        StructField("airline", StringType()),
        StructField("flight_number", IntegerType()),
        StructField("flight_date", DateType()),
        StructField("origin", StringType()),
        StructField("noticed_at", TimestampNTZType()),
        StructField("announced_delay", IntegerType()),
        StructField("departed_at", TimestampNTZType()),
        StructField("actual_delay", IntegerType()),
        StructField("warning_minutes", LongType()),
    ]
)


def notice_to_departure(
    spark: SparkSession, clean_table: str, schema: StructType, out_table: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Match each flight's first delay notice with its departure.

    The notice is the one received first, the departure the one with the earliest
    event time.  They may arrive in any order and however late.  State is one small
    row per flight with its first notice and departure so far.  A flight is
    written once both are known, and again only if an earlier one turns up;
    ``read_notices`` returns each flight once.
    """
    events = _clean_stream(spark, clean_table, schema).where(F.col("event_type").isin("DELAY_NOTICE", "DEPARTED"))

    def first(kind: str, time: str):
        return F.min(F.when((F.col("event_type") == kind) & F.col(time).isNotNull(), F.struct(F.col(time).alias("at"), "event_id", "delay_minutes")))

    flights = events.groupBy(*FLIGHT_KEY).agg(first("DELAY_NOTICE", "received_at").alias("notice"), first("DEPARTED", "event_time").alias("departure"))
    matched = flights.where(F.col("notice").isNotNull() & F.col("departure").isNotNull()).select(
        *FLIGHT_KEY,
        F.col("notice.at").alias("noticed_at"),
        F.col("notice.delay_minutes").alias("announced_delay"),
        F.col("departure.at").alias("departed_at"),
        F.col("departure.delay_minutes").alias("actual_delay"),
        F.timestamp_diff("MINUTE", F.col("notice.at"), F.col("departure.at")).alias("warning_minutes"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, out_table, batch_id)

    _run(matched.writeStream.outputMode("update").foreachBatch(process), state_dir, trigger)


def read_notices(spark: SparkSession, out_table: str) -> DataFrame:
    """Every flight with a delay notice and a departure so far."""
    return read_latest(spark, out_table, NOTICE_SCHEMA, FLIGHT_KEY)


# --- running totals --------------------------------------------------------------------


def arrival_cause_totals(
    spark: SparkSession, clean_table: str, schema: StructType, out_table: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Running totals of delay minutes by cause per carrier from ARRIVED
    messages that carry causes."""
    events = _clean_stream(spark, clean_table, schema).where(
        (F.col("event_type") == "ARRIVED") & F.col("causes").isNotNull()
    )
    names = {"airline": "airline_minutes"}
    agg = events.groupBy("airline").agg(
        F.count(F.lit(1)).alias("arrivals"),
        *[
            F.coalesce(F.sum(F.col("causes")[f]), F.lit(0)).cast("bigint").alias(names.get(f, f))
            for f in CAUSE_FIELDS
        ],
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, out_table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(process), state_dir, trigger)


def normalized_remarks(remarks) -> F.Column:
    """Remarks trimmed of surrounding white space and lower-cased; NULL and
    empty remarks dropped."""
    cleaned = F.transform(remarks, lambda r: F.lower(F.regexp_replace(r, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    return F.filter(cleaned, lambda r: r.isNotNull() & (r != ""))


def remarks_term_counts(
    spark: SparkSession, clean_table: str, schema: StructType, out_table: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Occurrences of each normalised remark and the number of distinct
    events that carry it."""
    events = _clean_stream(spark, clean_table, schema).where(F.col("remarks").isNotNull())
    per_event = events.select("event_id", normalized_remarks(F.col("remarks")).alias("r"))
    terms = per_event.select(F.explode(F.array_distinct("r")).alias("remark"), "r").select(
        "remark", F.size(F.filter("r", lambda x: x == F.col("remark"))).alias("n")
    )
    agg = terms.groupBy("remark").agg(F.sum("n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("events"))

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, out_table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(process), state_dir, trigger)


__all__ = [
    "ALERT_COLUMNS",
    "QUARANTINE_SCHEMA",
    "airport_daily_board",
    "arrival_cause_totals",
    "deduplicate_events",
    "delay_notice_alerts",
    "feed_schema",
    "flight_status_latest",
    "hourly_departure_delays",
    "notice_to_departure",
    "quarantine_late_events",
    "read_board",
    "read_clean_events",
    "read_feed",
    "read_hourly",
    "read_notices",
    "read_status",
    "remarks_term_counts",
]


# Plain SQL stating the final tables the feed jobs keep, over the whole feed.
_EARLIEST_COPY_SQL = """
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_no FROM flight_events)
WHERE copy_no = 1
"""

STREAM_EVENT_DEDUP_SQL = _EARLIEST_COPY_SQL

STREAM_FLIGHT_STATUS_LATEST_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin
                        ORDER BY event_time DESC, received_at DESC, event_id DESC) AS k
                        FROM e WHERE event_time IS NOT NULL) WHERE k = 1),
dep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin
                       ORDER BY event_time DESC, received_at DESC, event_id DESC) AS k
                       FROM e WHERE event_time IS NOT NULL AND event_type = 'DEPARTED') WHERE k = 1),
arr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin
                       ORDER BY event_time DESC, received_at DESC, event_id DESC) AS k
                       FROM e WHERE event_time IS NOT NULL AND event_type = 'ARRIVED') WHERE k = 1),
cnt AS (SELECT airline, flight_number, flight_date, origin, count(*) AS events FROM e GROUP BY ALL)
SELECT last.airline, last.flight_number, last.flight_date, last.origin, last.event_type AS status,
       last.event_time AS status_time, dep.delay_minutes AS dep_delay, arr.delay_minutes AS arr_delay, cnt.events
FROM last JOIN cnt USING (airline, flight_number, flight_date, origin)
LEFT JOIN dep USING (airline, flight_number, flight_date, origin)
LEFT JOIN arr USING (airline, flight_number, flight_date, origin)
"""

STREAM_HOURLY_DEPARTURE_DELAYS_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL})
SELECT origin, date_trunc('hour', event_time) AS window_start, count(*) AS departures, avg(delay_minutes) AS mean_delay
FROM e WHERE event_type = 'DEPARTED' AND event_time IS NOT NULL AND received_at <= event_time + INTERVAL 2 HOUR
GROUP BY 1, 2
"""

STREAM_AIRPORT_DAILY_BOARD_SQL = """
SELECT origin, flight_date,
       count(DISTINCT (airline, flight_number)) FILTER (WHERE event_type = 'DEPARTED') AS departed,
       count(DISTINCT (airline, flight_number)) FILTER (WHERE event_type = 'ARRIVED') AS arrived,
       count(DISTINCT (airline, flight_number)) FILTER (WHERE event_type = 'CANCELLED') AS cancelled,
       count(DISTINCT (airline, flight_number)) FILTER (WHERE event_type = 'DIVERTED') AS diverted
FROM flight_events WHERE event_type IN ('DEPARTED', 'ARRIVED', 'CANCELLED', 'DIVERTED')
GROUP BY 1, 2
"""

STREAM_LATE_EVENT_QUARANTINE_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL})
SELECT event_id, event_type, event_time, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lateness_seconds,
       CASE WHEN event_time IS NULL THEN 'no_event_time' ELSE 'late' END AS reason
FROM e WHERE event_time IS NULL OR received_at > event_time + INTERVAL 2 HOUR
"""

STREAM_DELAY_NOTICE_ALERTS_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL}),
c AS (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin
                                   ORDER BY received_at, event_id) AS k
      FROM e WHERE event_type = 'DELAY_NOTICE' AND delay_minutes >= 60)
SELECT airline, flight_number, flight_date, origin, event_id, event_time, received_at, delay_minutes FROM c WHERE k = 1
"""

STREAM_NOTICE_TO_DEPARTURE_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin ORDER BY received_at, event_id) AS k
      FROM e WHERE event_type = 'DELAY_NOTICE'),
d AS (SELECT *, row_number() OVER (PARTITION BY airline, flight_number, flight_date, origin ORDER BY event_time, event_id) AS k
      FROM e WHERE event_type = 'DEPARTED' AND event_time IS NOT NULL)
SELECT n.airline, n.flight_number, n.flight_date, n.origin, n.received_at AS noticed_at, n.delay_minutes AS announced_delay,
       d.event_time AS departed_at, d.delay_minutes AS actual_delay,
       CAST(trunc((epoch_us(d.event_time) - epoch_us(n.received_at)) / 60000000.0) AS BIGINT) AS warning_minutes
FROM n JOIN d ON n.airline = d.airline AND n.flight_number = d.flight_number AND n.flight_date = d.flight_date AND n.origin = d.origin
WHERE n.k = 1 AND d.k = 1
"""

STREAM_ARRIVAL_CAUSE_TOTALS_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL})
SELECT airline, count(*) AS arrivals,
       CAST(coalesce(sum(causes.air_system), 0) AS BIGINT) AS air_system,
       CAST(coalesce(sum(causes.security), 0) AS BIGINT) AS security,
       CAST(coalesce(sum(causes.airline), 0) AS BIGINT) AS airline_minutes,
       CAST(coalesce(sum(causes.late_aircraft), 0) AS BIGINT) AS late_aircraft,
       CAST(coalesce(sum(causes.weather), 0) AS BIGINT) AS weather
FROM e WHERE event_type = 'ARRIVED' AND causes IS NOT NULL GROUP BY 1
"""

STREAM_REMARKS_TERM_COUNTS_SQL = f"""
WITH e AS ({_EARLIEST_COPY_SQL}),
x AS (SELECT event_id, lower(regexp_replace(r, '^\\s+|\\s+$', '', 'g')) AS remark
      FROM e, unnest(remarks) AS u(r) WHERE r IS NOT NULL)
SELECT remark, count(*) AS mentions, count(DISTINCT event_id) AS events FROM x WHERE remark <> '' GROUP BY 1
"""


FEED_JOBS = ("status", "hourly", "board", "quarantine", "alerts", "notices", "causes", "remarks")


def run_feed(
    spark: SparkSession,
    source: str,
    base: str,
    jobs: tuple[str, ...] = FEED_JOBS,
    trigger: dict | None = None,
) -> None:
    """Run the clean-events job and the chosen downstream jobs over the feed
    at ``source``, keeping every output and checkpoint under ``base``.

    With the default ``availableNow`` trigger each job processes what has
    arrived and stops (run it on a schedule); with, say,
    ``{"processingTime": "1 minute"}`` the queries keep running.
    """
    schema = feed_schema(spark, source)
    clean = f"{base}/clean_events"
    deduplicate_events(spark, source, clean, f"{base}/state/clean_events", trigger=trigger)
    runners = {
        "status": lambda: flight_status_latest(spark, clean, schema, f"{base}/status", f"{base}/state/status", trigger),
        "hourly": lambda: hourly_departure_delays(
            spark, clean, schema, f"{base}/hourly", f"{base}/state/hourly", trigger=trigger
        ),
        "board": lambda: airport_daily_board(spark, clean, schema, f"{base}/board", f"{base}/state/board", trigger),
        "quarantine": lambda: quarantine_late_events(
            spark, clean, schema, f"{base}/quarantine", f"{base}/live", f"{base}/state/quarantine", trigger=trigger
        ),
        "alerts": lambda: delay_notice_alerts(spark, clean, schema, f"{base}/alerts", f"{base}/state/alerts", trigger=trigger),
        "notices": lambda: notice_to_departure(spark, clean, schema, f"{base}/notices", f"{base}/state/notices", trigger),
        "causes": lambda: arrival_cause_totals(spark, clean, schema, f"{base}/cause_totals", f"{base}/state/cause_totals", trigger),
        "remarks": lambda: remarks_term_counts(spark, clean, schema, f"{base}/remarks", f"{base}/state/remarks", trigger),
    }
    for name in jobs:
        runners[name]()


def main(argv: list[str] | None = None) -> None:
    import argparse

    from aerolytics.session import build_session

    parser = argparse.ArgumentParser(description="Streaming jobs over the flight status feed")
    parser.add_argument("source", help="folder (or glob) where feed Parquet files arrive")
    parser.add_argument("base", help="folder for the outputs and checkpoints")
    parser.add_argument("--jobs", default=",".join(FEED_JOBS), help="comma-separated: " + ",".join(FEED_JOBS))
    parser.add_argument("--every", help="keep running with this trigger interval, e.g. '1 minute'")
    args = parser.parse_args(argv)
    spark = build_session("aerolytics-feed")
    trigger = {"processingTime": args.every} if args.every else None
    run_feed(spark, args.source, args.base, tuple(j for j in args.jobs.split(",") if j), trigger)
    if args.every:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
