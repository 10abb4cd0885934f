"""SQL fragments shared by the plain-SQL statements that document, over the
same tables, what several jobs return.  Tests run those statements on DuckDB
and compare them with the Spark jobs."""

# Flight date from YEAR, MONTH, DAY: NULL when a part is NULL or no such day exists.
FLIGHT_DATE_SQL = (
    "CASE WHEN YEAR BETWEEN 1 AND 9999 AND MONTH BETWEEN 1 AND 12 AND DAY BETWEEN 1 AND 31 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) END"
)

# DEPARTURE_DELAY read as a trimmed decimal number truncated toward zero.
DEP_DELAY_SQL = (
    "CASE WHEN regexp_full_match(trim(DEPARTURE_DELAY), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim(DEPARTURE_DELAY) AS DOUBLE)) AS INTEGER) END"
)

# Scheduled departure clock (1 to 4 digit HHMM text) as minutes after midnight.
DEP_CLOCK_SQL = (
    "CASE WHEN regexp_full_match(trim(SCHEDULED_DEPARTURE), '[0-9]{1,4}') "
    "AND CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) % 100 <= 59 "
    "AND (CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) // 100 < 24 OR CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) = 2400) "
    "THEN CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) // 100 * 60 + CAST(trim(SCHEDULED_DEPARTURE) AS INTEGER) % 100 END"
)

# Operated flights joined to both airport roles and the airline, with the date.
PREPARED_FLIGHTS_SQL = f"""
SELECT f.* EXCLUDE (ORIGIN_AIRPORT, DESTINATION_AIRPORT),
       o.AIRPORT_NAME AS AIRPORT_NAME_ORIGIN,
       d.AIRPORT_NAME AS AIRPORT_NAME_DESTINATION,
       a.AIRLINE_NAME,
       {FLIGHT_DATE_SQL} AS "DATE"
FROM flights f
JOIN airports o ON o.IATA_CODE_AIRPORTS = f.ORIGIN_AIRPORT
JOIN airports d ON d.IATA_CODE_AIRPORTS = f.DESTINATION_AIRPORT
JOIN airlines a ON a.IATA_CODE_AIRLINES = f.AIRLINE
WHERE f.CANCELLED = 0
"""
