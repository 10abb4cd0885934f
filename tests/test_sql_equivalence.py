"""Every job that has an equivalent plain-SQL statement returns what that SQL returns."""

import pytest

from aerolytics import jobs
from aerolytics.plans import audit, metrics, quality, reports, rotations
from tests.sqlcheck import assert_same

CASES = {
    "top_airports_by_flights": (jobs.top_airports_by_flights, reports.TOP_AIRPORTS_BY_FLIGHTS_SQL, True),
    "top_airlines_on_time": (jobs.top_airlines_on_time, reports.TOP_AIRLINES_ON_TIME_SQL, True),
    "top_routes_by_origin": (jobs.top_routes_by_origin, reports.TOP_ROUTES_BY_ORIGIN_SQL, True),
    "weekday_arrival_delay": (jobs.weekday_arrival_delay, reports.WEEKDAY_ARRIVAL_DELAY_SQL, True),
    "delay_reason_breakdown": (jobs.delay_reason_breakdown, reports.DELAY_REASON_BREAKDOWN_SQL, True),
    "flight_date_range": (jobs.flight_date_range, audit.FLIGHT_DATE_RANGE_SQL, False),
}
for _module, _names in [
    (metrics, [
        "airline_monthly_scorecard", "airline_monthly_dense_rank", "airport_delay_anomaly_days",
        "hourly_departure_profile", "taxi_out_by_airport_month", "schedule_padding_by_route",
        "airline_market_share_by_airport", "route_competition_index", "tail_utilization_top",
        "delay_bucket_histogram", "airline_cumulative_delay", "route_on_time_ranking",
        "airport_daily_departures_filled", "airline_month_pivot", "arrival_delay_rollup",
        "delay_cause_by_airline_month", "delay_cause_minutes_by_airport", "cancellation_reasons_by_airline",
        "diverted_flight_summary", "worst_delays_per_airline", "carrier_on_time_trend",
    ]),
    (quality, [
        "unmatched_flight_codes", "dimension_key_check", "airline_flight_coverage", "invalid_flight_dates",
        "route_distance_conflicts", "scheduled_vs_reported_weekday",
    ]),
    (rotations, [
        "hub_connection_windows", "multi_leg_flight_numbers", "aircraft_rotation_delays", "late_aircraft_chains",
        "departure_timestamps", "aircraft_turnaround_minutes",
    ]),
]:
    for _n in _names:
        CASES[_n] = (getattr(jobs, _n), getattr(_module, _n.upper() + "_SQL"), False)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql, ordered)


@pytest.mark.parametrize("name", ["top_routes_by_origin", "delay_reason_breakdown", "hub_connection_windows",
                                  "worst_delays_per_airline", "late_aircraft_chains"])
def test_job_matches_sql_medium(spark, medium_dir, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, medium_dir), medium_dir, sql, ordered)


def test_rotation_jobs_with_forced_hot_groups(spark, small_dir):
    from aerolytics.plans import rotations as rot

    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    assert_same(rot.aircraft_rotation_delays(flights), small_dir, rot.AIRCRAFT_ROTATION_DELAYS_SQL)
    assert_same(rot.late_aircraft_chains(flights), small_dir, rot.LATE_AIRCRAFT_CHAINS_SQL)
    assert_same(rot.aircraft_turnaround_minutes(flights), small_dir, rot.AIRCRAFT_TURNAROUND_MINUTES_SQL)


def test_connection_windows_with_forced_time_buckets(spark, small_dir):
    from aerolytics.plans import rotations as rot

    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    assert_same(rot.hub_connection_windows(flights), small_dir, rot.HUB_CONNECTION_WINDOWS_SQL)
