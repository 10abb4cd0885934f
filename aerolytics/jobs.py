"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``flights``,
``airports``, ``airlines``, ``flight_events`` and ``flight_files`` (one
``<name>.parquet`` each) and returns the job's result as a DataFrame.  Jobs
that write (audit log, CSV export, stored tables) take an output folder; by
default they use a fresh folder under the session's shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolytics.plans import approx, audit, export, feedcheck, general, hotspots, ingest, metrics, models, network, profile, quality, repair, reports, rotations, storage, travel
from aerolytics.plans.flights import prepare_flights as _prepare
from aerolytics.session import scratch_path
from aerolytics.sources.tables import publish_table, read_table, read_tables, table_glob
from aerolytics.streaming import feed


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return _prepare(t.flights, t.airports, t.airlines)


# --- preparation and the five reports --------------------------------------


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights with airport and airline names and the flight date."""
    return _prepared(spark, data_dir)


def top_airports_by_flights(spark: SparkSession, data_dir: str, direction: str = "desc") -> DataFrame:
    """Report: the ten busiest origin airports among operated flights."""
    return reports.top_airports_by_flights(_prepared(spark, data_dir), direction)


def top_airlines_on_time(spark: SparkSession, data_dir: str, direction: str = "desc") -> DataFrame:
    """Report: the ten airlines with the most on-time or early arrivals."""
    return reports.top_airlines_on_time(_prepared(spark, data_dir), direction)


def top_routes_by_origin(spark: SparkSession, data_dir: str, direction: str = "desc") -> DataFrame:
    """Report: per origin, the ten destination/airline pairs that most often left on time."""
    return reports.top_routes_by_origin(_prepared(spark, data_dir), direction)


def weekday_arrival_delay(spark: SparkSession, data_dir: str, direction: str = "desc") -> DataFrame:
    """Report: mean arrival delay per reported day of the week."""
    return reports.weekday_arrival_delay(_prepared(spark, data_dir), direction)


def delay_reason_breakdown(spark: SparkSession, data_dir: str, direction: str = "desc") -> DataFrame:
    """Report: for late departures, frequency and minute share of each delay cause."""
    return reports.delay_reason_breakdown(_prepared(spark, data_dir), direction)


# --- run metadata and outputs ------------------------------------------------


def flight_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last flight date among prepared flights."""
    return audit.flight_date_range(_prepared(spark, data_dir))


def audit_record(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """One row summarising this run: its clock and the covered flight dates."""
    return audit.audit_record(_prepared(spark, data_dir), clock)


def audit_log_append(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Append this run's audit row to the audit folder and return the whole log."""
    folder = audit_dir or scratch_path(spark, "audit-log")
    return audit.audit_log_append(spark, _prepared(spark, data_dir), folder, clock)


def export_reports_csv(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "overwrite",
    header: bool = True,
    direction: str = "desc",
) -> DataFrame:
    """Write the five reports as CSV folders and count the rows each holds."""
    root = output_root or scratch_path(spark, "reports-csv")
    return export.export_reports_csv(spark, reports.all_reports(_prepared(spark, data_dir), direction), root, mode, header)


def report_console_preview(
    spark: SparkSession, data_dir: str, n: int = 20, truncate: bool = True, direction: str = "desc"
) -> DataFrame:
    """Print the five reports as text tables and return the printed rows."""
    return export.report_console_preview(spark, reports.all_reports(_prepared(spark, data_dir), direction), n, truncate)


# --- carrier and airport metrics ----------------------------------------------

def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time scorecard per carrier code."""
    return metrics.airline_monthly_scorecard(_flights(spark, data_dir))


def airline_monthly_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked each month by on-time arrival rate (dense ranks)."""
    return metrics.airline_monthly_dense_rank(_flights(spark, data_dir))


def airport_delay_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport days with a mean departure delay far above the airport's usual level."""
    return metrics.airport_delay_anomaly_days(_flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin and scheduled hour."""
    return metrics.hourly_departure_profile(_flights(spark, data_dir))


def taxi_out_by_airport_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out statistics per origin and month."""
    return metrics.taxi_out_by_airport_month(_flights(spark, data_dir))


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule slack per route and carrier."""
    return metrics.schedule_padding_by_route(_flights(spark, data_dir))


def airline_market_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin."""
    return metrics.airline_market_share_by_airport(_flights(spark, data_dir))


def route_competition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers, concentration index and leader share per directed route."""
    return metrics.route_competition_index(_flights(spark, data_dir))


def tail_utilization_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the ten aircraft with the most airborne minutes."""
    return metrics.tail_utilization_top(_flights(spark, data_dir))


def delay_bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay histogram per carrier."""
    return metrics.delay_bucket_histogram(_flights(spark, data_dir))


def airline_cumulative_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival-delay minutes per carrier with a running total."""
    return metrics.airline_cumulative_delay(_flights(spark, data_dir))


def route_on_time_ranking(spark: SparkSession, data_dir: str, min_flights: int = 30) -> DataFrame:
    """Per origin, the five best on-time destinations among busy routes."""
    return metrics.route_on_time_ranking(_flights(spark, data_dir), min_flights)


def airport_daily_departures_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per known airport and day of the covered period, zero-filled."""
    return metrics.airport_daily_departures_filled(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def airline_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights per carrier in twelve month columns."""
    return metrics.airline_month_pivot(_flights(spark, data_dir))


def arrival_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay totals per carrier and origin with subtotals and a grand total."""
    return metrics.arrival_delay_rollup(_flights(spark, data_dir))


def delay_cause_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause minutes and shares per carrier and month."""
    return metrics.delay_cause_by_airline_month(_flights(spark, data_dir))


def delay_cause_minutes_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause minutes per origin with the late-aircraft share."""
    return metrics.delay_cause_minutes_by_airport(_flights(spark, data_dir))


def cancellation_reasons_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per carrier and reason with their share of scheduled flights."""
    return metrics.cancellation_reasons_by_airline(_flights(spark, data_dir))


def diverted_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversions and diversion rate per route."""
    return metrics.diverted_flight_summary(_flights(spark, data_dir))


def worst_delays_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the flights with the five largest arrival delays, ties kept."""
    return metrics.worst_delays_per_airline(_flights(spark, data_dir))


# --- data quality -------------------------------------------------------------

def unmatched_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight codes that match no dimension row and the flights they drop."""
    t = read_tables(spark, data_dir)
    return quality.unmatched_flight_codes(t.flights, t.airports, t.airlines)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated codes and shared names in the airport and airline dimensions."""
    t = read_tables(spark, data_dir)
    return quality.dimension_key_check(t.airports, t.airlines)


def airline_flight_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline codes from either side with dimension rows and operated flights."""
    t = read_tables(spark, data_dir)
    return quality.airline_flight_coverage(t.flights, t.airlines)


def invalid_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of missing or impossible dates and weekday disagreements."""
    return quality.invalid_flight_dates(_flights(spark, data_dir))


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose flights report more than one distance."""
    return quality.route_distance_conflicts(_flights(spark, data_dir))


def scheduled_vs_reported_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per true weekday beside the reported-weekday figure."""
    return quality.scheduled_vs_reported_weekday(_prepared(spark, data_dir))


# --- rotations and connections ---------------------------------------------------

def hub_connection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-carrier connection opportunities per airport and day."""
    return rotations.hub_connection_windows(_flights(spark, data_dir))


def multi_leg_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight numbers flown as several legs on one day."""
    return rotations.multi_leg_flight_numbers(_flights(spark, data_dir))


def aircraft_rotation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's legs per day with the previous leg's arrival delay."""
    return rotations.aircraft_rotation_delays(_flights(spark, data_dir))


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest runs of consecutive late arrivals per aircraft-day."""
    return rotations.late_aircraft_chains(_flights(spark, data_dir))


def departure_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual departure timestamps per flight."""
    return rotations.departure_timestamps(_flights(spark, data_dir))


# --- delivered files and stored tables ---------------------------------------------

def validate_flight_files(
    spark: SparkSession, data_dir: str, ok_table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Check each delivered line against the schema; good rows to a typed
    table, bad lines to a quarantine folder with the reason."""
    lines = read_table(spark, data_dir, "flight_files").select("file_name", "line_no", "line")
    return ingest.validate_flight_files(
        spark, lines, ok_table or scratch_path(spark, "flights-ok"), quarantine or scratch_path(spark, "flights-quarantine")
    )


def deduplicate_flights(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct flights rows with their copy counts, written as a table."""
    return storage.deduplicate_flights(spark, _flights(spark, data_dir), path or scratch_path(spark, "flights-dedup"))


def clean_flights_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The typed, conformed flights table, written and read back."""
    return storage.clean_flights_table(spark, _flights(spark, data_dir), path or scratch_path(spark, "flights-clean"))


def write_flights_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Flights stored partitioned by year and month; rows per stored partition."""
    return storage.write_flights_by_month(spark, _flights(spark, data_dir), path or scratch_path(spark, "flights-by-month"))


# --- status feed (Structured Streaming) --------------------------------------------------

def _clean_feed(spark: SparkSession, data_dir: str, base: str | None = None):
    """Run the feed deduplication into a clean events table under ``base``."""
    base = base or scratch_path(spark, "feed")
    source = table_glob(data_dir, "flight_events")
    schema = feed.feed_schema(spark, source)
    feed.deduplicate_events(spark, source, f"{base}/clean_events", f"{base}/state/clean_events")
    return base, schema


def stream_event_dedup(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The feed as a clean event table: each event_id once, earliest copy kept."""
    base, schema = _clean_feed(spark, data_dir, base)
    return feed.read_clean_events(spark, f"{base}/clean_events", schema)


def stream_flight_status_latest(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Current status per flight, upserted from the feed."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.flight_status_latest(spark, f"{base}/clean_events", schema, f"{base}/status", f"{base}/state/status")
    return feed.read_status(spark, f"{base}/status")


def stream_hourly_departure_delays(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Departures and mean departure delay per origin in hourly event-time windows."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.hourly_departure_delays(spark, f"{base}/clean_events", schema, f"{base}/hourly", f"{base}/state/hourly")
    return feed.read_hourly(spark, f"{base}/hourly")


def stream_airport_daily_board(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Live departure-board totals per airport and day."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.airport_daily_board(spark, f"{base}/clean_events", schema, f"{base}/board", f"{base}/state/board")
    return feed.read_board(spark, f"{base}/board")


def stream_late_event_quarantine(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Feed messages without an event time or received too late, quarantined."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.quarantine_late_events(
        spark, f"{base}/clean_events", schema, f"{base}/quarantine", f"{base}/live", f"{base}/state/quarantine"
    )
    return feed.read_clean_events(spark, f"{base}/quarantine", feed.QUARANTINE_SCHEMA)


def stream_delay_notice_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """One alert per flight for its first departure-delay notice of an hour or more."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.delay_notice_alerts(spark, f"{base}/clean_events", schema, f"{base}/alerts", f"{base}/state/alerts")
    alert_schema = feed.StructType([schema[c] for c in feed.ALERT_COLUMNS])
    return feed.read_clean_events(spark, f"{base}/alerts", alert_schema)


def stream_notice_to_departure(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Each flight's first delay notice in the feed beside its departure."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.notice_to_departure(spark, f"{base}/clean_events", schema, f"{base}/notices", f"{base}/state/notices")
    return feed.read_notices(spark, f"{base}/notices")


def stream_arrival_cause_totals(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running delay-cause minute totals per carrier from arrival messages."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.arrival_cause_totals(spark, f"{base}/clean_events", schema, f"{base}/cause_totals", f"{base}/state/cause_totals")
    return spark.read.parquet(f"{base}/cause_totals")


def stream_remarks_term_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Counts of normalised free-text remarks in the feed."""
    base, schema = _clean_feed(spark, data_dir, base)
    feed.remarks_term_counts(spark, f"{base}/clean_events", schema, f"{base}/remarks", f"{base}/state/remarks")
    return spark.read.parquet(f"{base}/remarks")


def event_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do reported arrivals exist in flights, and with the same arrival delay?"""
    return feedcheck.event_feed_reconciliation(read_table(spark, data_dir, "flight_events"), _flights(spark, data_dir))


def merge_events_into_flights(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The flights table with the feed's updates applied as an upsert by flight."""
    return feedcheck.merge_events_into_flights(
        spark, read_table(spark, data_dir, "flight_events"), _flights(spark, data_dir), path or scratch_path(spark, "flights-merged")
    )


# --- general operators on the flight tables ----------------------------------------------

def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights arriving 15 or more minutes late."""
    return general.late_arrivals(_flights(spark, data_dir))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, number, aircraft and airports of every leg."""
    return general.flight_legs(_flights(spark, data_dir))


def route_schedule_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route label, schedule padding and parsed departure delay per leg."""
    return general.route_schedule_view(_flights(spark, data_dir))


def labelled_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines with a constant source label."""
    return general.labelled_airlines(_airlines(spark, data_dir))


def flights_with_departure_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with the departure delay parsed to minutes."""
    return general.flights_with_departure_minutes(_flights(spark, data_dir))


def airports_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with the code column renamed."""
    return general.airports_by_code(_airports(spark, data_dir))


def airports_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports without the country column."""
    return general.airports_without_country(_airports(spark, data_dir))


def weather_delay_melted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg's weather delay as an attribute/value pair."""
    return general.weather_delay_melted(_flights(spark, data_dir))


def delay_causes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leg and delay cause with positive minutes."""
    return general.delay_causes_long(_flights(spark, data_dir))


def operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that were not cancelled."""
    from aerolytics.plans.flights import operated_flights as keep_operated

    return keep_operated(_flights(spark, data_dir))


def airline_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline row with its operated flights."""
    return general.airline_directory(_airlines(spark, data_dir), _flights(spark, data_dir))


def all_flights_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flights with airport and airline names."""
    t = read_tables(spark, data_dir)
    return general.all_flights_enriched(t.flights, t.airports, t.airlines)


def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per carrier code."""
    return general.flights_per_airline(_flights(spark, data_dir))


def on_time_percent_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time arrival percentage per carrier and month."""
    return general.on_time_percent_by_airline_month(_flights(spark, data_dir))


def flights_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table totals in one row."""
    return general.flights_overview(_flights(spark, data_dir))


def cause_minutes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive minutes per delay cause over operated flights."""
    return general.cause_minutes_total(_flights(spark, data_dir))


def cause_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights with positive minutes per delay cause."""
    return general.cause_flight_counts(_flights(spark, data_dir))


def schedule_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid flight date over all rows."""
    return general.schedule_date_range(_flights(spark, data_dir))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, the three destinations with the most operated flights."""
    return general.top_destinations_per_origin(_flights(spark, data_dir))


def airline_share_of_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's percentage of operated flights."""
    return general.airline_share_of_flights(_flights(spark, data_dir))


def airports_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports sorted by name, descending."""
    return general.airports_by_name(_airports(spark, data_dir))


def airlines_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines sorted by name, then code."""
    return general.airlines_sorted(_airlines(spark, data_dir))


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the longest reported distance."""
    return general.longest_routes(_flights(spark, data_dir))


def dimension_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and airline codes stacked in one table."""
    return general.dimension_codes(_airports(spark, data_dir), _airlines(spark, data_dir))


def flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts and the flight date they form."""
    return general.flight_dates(_flights(spark, data_dir))


def airports_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the airports through the CSV sink and read them back."""
    from aerolytics.sources.csv import csv_scan, csv_sink

    target = path or scratch_path(spark, "airports-csv")
    csv_sink(_airports(spark, data_dir).select("IATA_CODE_AIRPORTS", "AIRPORT_NAME"), target)
    from aerolytics.schemas import AIRPORTS_SCHEMA

    return csv_scan(spark, target, AIRPORTS_SCHEMA, multi_line=True)


def airlines_console(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Print the airlines, sorted by code and name, and return the printed rows."""
    from aerolytics.plans.export import PREVIEW_SCHEMA
    from aerolytics.sources.csv import console_sink

    shown = general.airlines_sorted(_airlines(spark, data_dir)).select("IATA_CODE_AIRLINES", "AIRLINE_NAME")
    cells = console_sink(shown, n=n, title="airlines")
    return spark.createDataFrame([("airlines", i + 1, "|".join(c)) for i, c in enumerate(cells)], PREVIEW_SCHEMA)


# --- route network -------------------------------------------------------------------------

def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the flight-weighted route network."""
    return network.airport_pagerank(_flights(spark, data_dir))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into networks reachable from each other."""
    return network.airport_connected_components(_flights(spark, data_dir))


def hub_min_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable airport."""
    return network.hub_min_hops(_flights(spark, data_dir))


def route_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and closed triangles per airport in the undirected route network."""
    return network.route_triangles(_flights(spark, data_dir))


# --- sketches and samples ----------------------------------------------------------------

def approx_distinct_tails_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier."""
    return approx.approx_distinct_tails_by_airline(_flights(spark, data_dir))


def approx_delay_quantiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per origin."""
    return approx.approx_delay_quantiles_by_airport(_flights(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest directed routes."""
    return approx.approx_heavy_routes(_flights(spark, data_dir))


def approx_daily_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft flying each day."""
    return approx.approx_daily_active_aircraft(_flights(spark, data_dir))


def stratified_flight_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of each carrier's flights."""
    return approx.stratified_flight_sample(_flights(spark, data_dir), 0.01, seed)


# --- models ---------------------------------------------------------------------------

def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay regression evaluated on held-out months against a per-carrier baseline."""
    return models.arrival_delay_regression(_flights(spark, data_dir))


def delay_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of arriving 15+ minutes late, evaluated by AUC on held-out months."""
    return models.delay_risk_classifier(_flights(spark, data_dir))


def cancellation_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation risk, evaluated by AUC on the last quarter."""
    return models.cancellation_risk_classifier(_flights(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports clustered by hourly departure-delay profile."""
    return models.airport_delay_clusters(_flights(spark, data_dir))


def daily_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day mean arrival-delay forecast for the busiest airports."""
    return models.daily_delay_forecast(_flights(spark, data_dir))


def aircraft_turnaround_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground time between an aircraft's consecutive legs, per airport."""
    return rotations.aircraft_turnaround_minutes(_flights(spark, data_dir))


def carrier_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each carrier's on-time rate, with large drops flagged."""
    return metrics.carrier_on_time_trend(_flights(spark, data_dir))


def airline_delay_vs_route_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay beside that of others on its routes."""
    return metrics.airline_delay_vs_route_peers(_flights(spark, data_dir))


def origin_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and day, the share of departure delay that late aircraft brought in."""
    return rotations.origin_delay_propagation(read_table(spark, data_dir, "rotation_flights"))


def ground_buffer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the departure delay that longer stops on the ground would save."""
    return rotations.ground_buffer_savings(read_table(spark, data_dir, "rotation_flights"))


# --- repairs, profiles and travel --------------------------------------------------------

def restore_airport_codes(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """All flights, with numeric airport ids replaced by the airports they stand for."""
    base = base or scratch_path(spark, "restored")
    events = read_table(spark, data_dir, "flight_events")
    return repair.restore_airport_codes(spark, _flights(spark, data_dir), events, f"{base}/flights", f"{base}/airport_ids")


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, extreme and most frequent values of every flights column."""
    return profile.flights_column_profile(_flights(spark, data_dir))


def conflicting_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights recorded more than once with different content."""
    return profile.conflicting_flight_records(_flights(spark, data_dir))


def monthly_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the codes in flights from month to month."""
    return profile.monthly_code_drift(_flights(spark, data_dir))


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the earliest arrival everywhere for travellers from the busiest airport."""
    return travel.earliest_arrivals_from_hub(_flights(spark, data_dir))


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled flight's next operated one on the route, and the wait for it."""
    return travel.rebooking_after_cancellation(_flights(spark, data_dir))


def punctual_alternative_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby airports from which flights to the same destination are more punctual."""
    return travel.punctual_alternative_airports(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def late_arrival_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers, airports and times at which flights arrive late at least twice as often as overall."""
    return hotspots.late_arrival_hotspots(_flights(spark, data_dir))


def flight_status_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every flight's status as known at each moment, written as a table."""
    path = path or scratch_path(spark, "status-history")
    publish_table(feedcheck.flight_status_history(read_table(spark, data_dir, "flight_events")), path)
    return spark.read.parquet(path)
