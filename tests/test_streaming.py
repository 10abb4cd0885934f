"""Streaming jobs over a small made-up status feed, delivered in two parts to
check that a restart resumes without loss or repeats."""

import datetime as dt
import os

import pytest

from aerolytics.streaming import feed

T = dt.datetime
D = dt.date(2018, 5, 1)
SCHEMA = (
    "event_id long, event_type string, airline string, flight_number int, flight_date date, origin string, "
    "destination string, tail_number string, event_time timestamp_ntz, received_at timestamp_ntz, "
    "delay_minutes int, gate string, "
    "causes struct<air_system:int,security:int,airline:int,late_aircraft:int,weather:int>, remarks array<string>"
)


def ev(i, kind, fn, et, ra, delay=None, causes=None, remarks=None, airline="AA", origin="NOR"):
    return (i, kind, airline, fn, D, origin, "SOU", "N1", et, ra, delay, None, causes, remarks)


# Made-up feed messages: redeliveries, late and early clocks, a missing event time.
PART1 = [
    ev(1, "SCHEDULED", 10, T(2018, 5, 1, 8), T(2018, 5, 1, 7)),
    ev(2, "DELAY_NOTICE", 10, T(2018, 5, 1, 8, 5), T(2018, 5, 1, 8, 6), 75, remarks=[" Deicing", "deicing ", None]),
    ev(2, "DELAY_NOTICE", 10, T(2018, 5, 1, 8, 5), T(2018, 5, 1, 8, 20), 75, remarks=[" Deicing", "deicing ", None]),
    ev(3, "DEPARTED", 10, T(2018, 5, 1, 9, 20), T(2018, 5, 1, 9, 21), 80),
    ev(4, "DELAY_NOTICE", 10, T(2018, 5, 1, 9, 0), T(2018, 5, 1, 9, 1), 90),
    ev(5, "DEPARTED", 11, None, T(2018, 5, 1, 9, 30), 5),
    ev(6, "DEPARTED", 12, T(2018, 5, 1, 6, 0), T(2018, 5, 1, 9, 30), 3),
]
PART2 = [
    ev(2, "DELAY_NOTICE", 10, T(2018, 5, 1, 8, 5), T(2018, 5, 1, 10, 0), 75),
    ev(7, "ARRIVED", 10, T(2018, 5, 1, 11, 0), T(2018, 5, 1, 11, 2), 70, causes=(10, None, 20, 40, 0)),
    ev(8, "SCHEDULED", 10, T(2018, 5, 1, 7, 0), T(2018, 5, 1, 11, 5)),
    ev(9, "DELAY_NOTICE", 10, T(2018, 5, 1, 10, 0), T(2018, 5, 1, 11, 6), 120),
    ev(10, "DEPARTED", 12, T(2018, 5, 1, 6, 30), T(2018, 5, 1, 6, 0), -2, remarks=["Gate Hold"]),
]


@pytest.fixture()
def feed_dirs(spark, scratch):
    source = os.path.join(scratch, "feed")
    base = os.path.join(scratch, "out")
    spark.createDataFrame(PART1, SCHEMA).coalesce(1).write.parquet(os.path.join(source, "part1"))
    return spark, source, base


def _deliver_second(spark, source):
    spark.createDataFrame(PART2, SCHEMA).coalesce(1).write.parquet(os.path.join(source, "part2"))


def _run_all(spark, source, base):
    glob = os.path.join(source, "*", "*.parquet")
    schema = feed.feed_schema(spark, glob)
    clean = f"{base}/clean"
    feed.deduplicate_events(spark, glob, clean, f"{base}/state/clean")
    feed.flight_status_latest(spark, clean, schema, f"{base}/status", f"{base}/state/status")
    feed.delay_notice_alerts(spark, clean, schema, f"{base}/alerts", f"{base}/state/alerts")
    feed.quarantine_late_events(spark, clean, schema, f"{base}/quar", f"{base}/live", f"{base}/state/quar")
    feed.remarks_term_counts(spark, clean, schema, f"{base}/remarks", f"{base}/state/remarks")
    feed.arrival_cause_totals(spark, clean, schema, f"{base}/causes", f"{base}/state/causes")
    feed.hourly_departure_delays(spark, clean, schema, f"{base}/hourly", f"{base}/state/hourly")
    return schema


def test_feed_jobs_resume_after_restart(feed_dirs):
    spark, source, base = feed_dirs
    _run_all(spark, source, base)
    _deliver_second(spark, source)
    schema = _run_all(spark, source, base)

    clean = feed.read_clean_events(spark, f"{base}/clean", schema).collect()
    assert sorted(r.event_id for r in clean) == list(range(1, 11))
    assert [r.received_at for r in clean if r.event_id == 2] == [T(2018, 5, 1, 8, 6)]

    status = {r.flight_number: r for r in feed.read_status(spark, f"{base}/status").collect()}
    assert status[10].status == "ARRIVED" and status[10].events == 7
    assert status[10].dep_delay == 80 and status[10].arr_delay == 70
    assert 11 not in status
    assert status[12].status == "DEPARTED" and status[12].status_time == T(2018, 5, 1, 6, 30)

    alerts = feed.read_clean_events(spark, f"{base}/alerts", schema.__class__([schema[c] for c in feed.ALERT_COLUMNS])).collect()
    assert [(r.flight_number, r.event_id) for r in alerts] == [(10, 2)]

    quarantined = {r.event_id: (r.reason, r.lateness_seconds) for r in feed.read_clean_events(spark, f"{base}/quar", feed.QUARANTINE_SCHEMA).collect()}
    assert quarantined == {5: ("no_event_time", None), 6: ("late", 3 * 3600 + 1800), 8: ("late", 4 * 3600 + 300)}

    remarks = {r.remark: (r.mentions, r.events) for r in spark.read.parquet(f"{base}/remarks").collect()}
    assert remarks == {"deicing": (2, 1), "gate hold": (1, 1)}

    causes = [tuple(r) for r in spark.read.parquet(f"{base}/causes").collect()]
    assert causes == [("AA", 1, 10, 0, 20, 40, 0)]

    windows = feed.read_hourly(spark, f"{base}/hourly").collect()
    hourly = {(r.origin, r.window_start): (r.departures, r.mean_delay) for r in windows}
    assert hourly == {("NOR", T(2018, 5, 1, 6)): (1, -2.0), ("NOR", T(2018, 5, 1, 9)): (1, 80.0)}
    assert len(windows) == len(hourly)


def test_rerun_without_new_files_changes_nothing(feed_dirs):
    spark, source, base = feed_dirs
    _deliver_second(spark, source)
    schema = _run_all(spark, source, base)
    before = sorted(map(tuple, feed.read_status(spark, f"{base}/status").collect()), key=repr)
    _run_all(spark, source, base)
    after = sorted(map(tuple, feed.read_status(spark, f"{base}/status").collect()), key=repr)
    assert before == after
    assert feed.read_clean_events(spark, f"{base}/clean", schema).count() == 10


def test_clock_that_runs_ahead_closes_no_window(spark, scratch):
    # made-up departures in three deliveries; the first one's clock is 12 hours ahead
    source, base = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    for i, (event, received) in enumerate([(21, 9), (10, 10), (11, 11)]):
        row = ev(i, "DEPARTED", i, T(2018, 5, 1, event), T(2018, 5, 1, received, 1), 5)
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        feed.run_feed(spark, os.path.join(source, "*", "*.parquet"), base, jobs=("hourly",))
    assert {r.window_start.hour for r in feed.read_hourly(spark, f"{base}/hourly").collect()} == {10, 11, 21}


def test_windows_are_written_once_and_then_dropped(spark, scratch):
    # made-up departures: the window of 8 o'clock is final once the feed has got past 11 o'clock
    source, base, seen = os.path.join(scratch, "feed"), os.path.join(scratch, "out"), []
    hours = lambda rows: sorted(r.window_start.hour for r in rows.collect())
    for i, (event, received) in enumerate([((8, 5), (8, 6)), ((8, 59), (10, 59)), ((11, 0), (11, 1)), ((13, 0), (14, 1))]):
        row = ev(i, "DEPARTED", i, T(2018, 5, 1, *event), T(2018, 5, 1, *received), 10 * i)
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        feed.run_feed(spark, os.path.join(source, "*", "*.parquet"), base, jobs=("hourly",))
        written = feed.read_batches(spark, f"{base}/hourly", feed.HOURLY_SCHEMA)
        seen.append((hours(written), hours(feed.read_last_batch(spark, f"{base}/hourly-open", feed.HOURLY_SCHEMA))))
    assert seen == [([], [8]), ([], [8]), ([8], [11]), ([8, 11], [13])]
    means = {r.window_start.hour: (r.departures, r.mean_delay) for r in feed.read_hourly(spark, f"{base}/hourly").collect()}
    assert means == {8: (2, 5.0), 11: (1, 20.0), 13: (1, 30.0)}


@pytest.mark.parametrize("stopped_before", ["write", "rename", "checkpoint"])
def test_stop_at_any_point_of_a_batch_loses_nothing(feed_dirs, monkeypatch, stopped_before):
    spark, source, base = feed_dirs
    glob = os.path.join(source, "*", "*.parquet")
    publish = feed.append_batch

    def stopped(df, table, batch_id):
        if stopped_before == "rename":  # the files are there, but under their hidden name
            df.write.parquet(f"{table}/_unfinished-batch-{batch_id:012d}-stopped")
        elif stopped_before == "checkpoint":
            publish(df, table, batch_id)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(feed, "append_batch", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        feed.deduplicate_events(spark, glob, f"{base}/clean", f"{base}/state/clean")
    monkeypatch.undo()
    schema = _run_all(spark, source, base)
    clean = feed.read_clean_events(spark, f"{base}/clean", schema).collect()
    assert sorted(r.event_id for r in clean) == list(range(1, 7))
