"""Where flights arrive late far more often than overall."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.plans.common import dep_clock, operated
from aerolytics.plans.sql import DEP_CLOCK_SQL
from aerolytics.session import stored

ATTRIBUTES = ("airline", "origin", "destination", "month", "weekday", "hour")


def late_arrival_hotspots(flights: DataFrame, min_share: str = "0.001", min_lift: str = "2", late_minutes: int = 15, most: int = 3) -> DataFrame:
    """Combinations of up to ``most`` attribute values that cover at least
    ``min_share`` of all flights and whose share of late arrivals is ``min_lift``
    times the overall one or more.  Attributes that are left open are null.

    Flights are counted once for each full set of values; all combinations are
    sums over these counts.  The limits are compared as exact fractions.
    """
    hour = (F.floor(dep_clock() / 60) % 24).cast("int")
    rows = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull()).select(
        F.col("AIRLINE").alias("airline"), F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"),
        F.col("MONTH").alias("month"), F.col("DAY_OF_WEEK").alias("weekday"), hour.alias("hour"), (F.col("ARRIVAL_DELAY") >= late_minutes).alias("is_late"),
    )
    counts = stored(rows.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_late").alias("late")), "late-arrivals")
    total = counts.agg(F.sum("flights").alias("all_flights"), F.sum("late").alias("all_late")).first()
    if not total.all_late:
        total = {"all_flights": 1, "all_late": 1}  # nothing is late, so nothing is left below

    sets = [list(s) for size in range(1, most + 1) for s in combinations(ATTRIBUTES, size)]
    open_or_known = [(F.grouping(a) == 1).alias(f"{a} is open") for a in ATTRIBUTES]
    found = counts.groupingSets([[F.col(a) for a in s] for s in sets], *map(F.col, ATTRIBUTES)).agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"), *open_or_known)
    for a in ATTRIBUTES:
        found = found.where(F.col(f"{a} is open") | F.col(a).isNotNull())

    def exact(value: Column | int) -> Column:
        return (value if isinstance(value, Column) else F.lit(str(value))).cast("decimal(19,0)")

    share, lift = Fraction(min_share), Fraction(min_lift)
    covers = exact(F.col("flights")) * share.denominator >= exact(share.numerator * total["all_flights"])
    often = exact(F.col("late")) * exact(total["all_flights"] * lift.denominator) >= exact(F.col("flights")) * exact(total["all_late"] * lift.numerator)
    late_share = F.col("late") / F.col("flights")
    overall = total["all_late"] / total["all_flights"]
    hot = found.where((F.col("late") > 0) & covers & often)
    return hot.select(*ATTRIBUTES, "flights", "late", late_share.alias("late_share"), (late_share / overall).alias("lift"))


_SETS_SQL = ", ".join(f"({', '.join(s)})" for size in (1, 2, 3) for s in combinations(ATTRIBUTES, size))
_KNOWN_SQL = " AND ".join(f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)

LATE_ARRIVAL_HOTSPOTS_SQL = f"""
WITH r AS (
  SELECT AIRLINE AS airline, ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, MONTH AS month, DAY_OF_WEEK AS weekday,
         CAST({DEP_CLOCK_SQL} // 60 % 24 AS INTEGER) AS hour, ARRIVAL_DELAY >= 15 AS is_late
  FROM flights WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_late) AS l FROM r),
g AS (SELECT {', '.join(f'r.{a}' for a in ATTRIBUTES)}, count(*) AS flights, count(*) FILTER (WHERE is_late) AS late
      FROM r GROUP BY GROUPING SETS ({_SETS_SQL}) HAVING {_KNOWN_SQL})
SELECT g.*, late / flights AS late_share, (late / flights) / (l / n) AS lift
FROM g, t WHERE late > 0 AND flights * 1000 >= n AND late * n >= 2 * l * flights
"""
