"""The route network: airports as nodes, operated flights as edges.

Graph algorithms run as iterated DataFrame joins and aggregates, so the
edge list stays distributed however large it is.  Iterations checkpoint to
the shared checkpoint folder every few rounds to keep plans short and to let
a lost executor recompute from the last checkpoint, not from the start.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.plans.common import operated
from aerolytics.session import checkpoint_dir, stored


def _route_rows(flights: DataFrame) -> DataFrame:
    return operated(flights).where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull()).select(
        F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst")
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --- PageRank --------------------------------------------------------------------------


def airport_pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-7,
    rounds_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank of airports over operated flights, edges weighted by flight
    counts; airports without departures spread their rank evenly.

    Power iteration in which the rank of airports without departures flows
    through one extra sink node (NULL) that hands it on, one round later,
    to every airport.  The fixed point is the PageRank vector, and each round
    reads the previous ranks exactly once (one join, one aggregate), so
    ``rounds_per_checkpoint`` rounds are chained into one job before the
    ranks are checkpointed.  The edge list is stored once, so Spark knows its
    size when it plans the joins.  Every rank is at least the teleport share
    (1 - damping) / N, and the remaining error is below the change over the
    last chain, so iteration stops once that L1 change is below ``rel_tol``
    times the teleport share: every rank is then within ``rel_tol`` of the
    fixed point, relatively.
    """
    rows = _route_rows(flights).where(F.col("src") != F.col("dst"))
    weights = rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = _checkpointed(
        rows.select(F.col("src").alias("node")).unionByName(rows.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport"), F.lit(0.0).alias("rank"))
    null_node = F.lit(None).cast("string")
    real = weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    into_sink = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), null_node.alias("dst"), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(null_node.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"))
    edges = stored(real.unionByName(into_sink).unionByName(from_sink), "edges")
    base = (1.0 - damping) / n
    tol = rel_tol * base

    def step(r: DataFrame) -> DataFrame:
        flow = edges.join(r, edges["src"].eqNullSafe(r["node"])).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        rank = F.when(F.col("dst").isNull(), F.col("inflow")).otherwise(F.lit(base) + F.lit(damping) * F.col("inflow"))
        return flow.select(F.col("dst").alias("node"), rank.alias("rank"))

    start = nodes.select("node", F.lit(1.0 / n).alias("rank")).unionByName(
        nodes.limit(1).select(null_node.alias("node"), F.lit(0.0).alias("rank"))
    )
    ranks = _checkpointed(start)
    while True:
        current = ranks
        for _ in range(rounds_per_checkpoint):
            current = step(current)
        current = _checkpointed(current)
        before = ranks.select(F.col("node").alias("_node"), F.col("rank").alias("_before"))
        change = current.join(before, current["node"].eqNullSafe(before["_node"])).select(
            F.sum(F.abs(F.col("rank") - F.col("_before")))
        ).first()[0]
        ranks = current
        if change is not None and change < tol:
            break
    return ranks.where(F.col("node").isNotNull()).select(F.col("node").alias("airport"), "rank")


# --- connected components ---------------------------------------------------------------


def airport_connected_components(flights: DataFrame) -> DataFrame:
    """Groups of airports linked by operated flights, direction ignored.

    Label propagation: every airport takes the smallest code among itself
    and its neighbours until nothing changes; the label is then the
    smallest code of its component.
    """
    rows = _route_rows(flights)
    und = rows.unionByName(rows.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where(
        F.col("src") != F.col("dst")
    )
    edges = _checkpointed(und.distinct())
    nodes = rows.select(F.col("src").alias("node")).unionByName(rows.select(F.col("dst").alias("node"))).distinct()
    labels = _checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", F.col("label"))).alias("label"), (F.col("offer") < F.col("label")).alias("moved")
        )
        updated = _checkpointed(updated)
        moved = updated.where(F.col("moved")).limit(1).count()
        labels = updated.select("node", "label")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport"), F.col("label").alias("component"), "size"
    )


AIRPORT_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE r AS (
  SELECT ORIGIN_AIRPORT AS u, DESTINATION_AIRPORT AS v FROM flights
  WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL),
e AS (SELECT u, v FROM r UNION SELECT v, u FROM r),
nodes AS (SELECT u AS node FROM e UNION SELECT v FROM e),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT reach.a, e.v FROM reach JOIN e ON e.u = reach.b),
comp AS (SELECT a AS airport, min(b) AS component FROM reach GROUP BY a)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


# --- shortest hop counts ---------------------------------------------------------------------


def hub_min_hops(flights: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every airport it
    reaches (directed breadth-first search, one join per hop)."""
    rows = _route_rows(flights)
    hub = rows.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("src").asc()).limit(1)
    edges = _checkpointed(rows.distinct())
    visited = _checkpointed(hub.select(F.col("src").alias("airport"), F.lit(0).alias("hops")))
    frontier = visited
    for hop in count(1):
        reached = edges.join(frontier.select(F.col("airport").alias("src")), "src").select(F.col("dst").alias("airport")).distinct()
        new = _checkpointed(reached.join(visited, "airport", "left_anti").select("airport", F.lit(hop).alias("hops")))
        if new.limit(1).count() == 0:
            break
        visited = _checkpointed(visited.unionByName(new))
        frontier = new
    return visited


HUB_MIN_HOPS_SQL = """
WITH RECURSIVE r AS (
  SELECT ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM flights
  WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL),
hub AS (SELECT s FROM r GROUP BY s ORDER BY count(*) DESC, s ASC LIMIT 1),
e AS (SELECT DISTINCT s, d FROM r),
bfs(airport, hops) AS (
  SELECT s, 0 FROM hub
  UNION SELECT e.d, bfs.hops + 1 FROM bfs JOIN e ON e.s = bfs.airport WHERE bfs.hops < 64)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport
"""


# --- triangles -------------------------------------------------------------------------------


def route_triangles(flights: DataFrame) -> DataFrame:
    """Degree and number of triangles per airport in the undirected route
    network.

    Each edge is oriented from its lower-ranked end (by degree, then code)
    to the higher one, so every node has at most about sqrt(2E) out-edges;
    a triangle is then found exactly once, at its lowest-ranked node, by
    joining pairs of out-edges with the edge that closes them.
    """
    rows = _route_rows(flights).where(F.col("src") != F.col("dst"))
    und = rows.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    und = _checkpointed(und)
    ends = und.select(F.col("a").alias("node")).unionAll(und.select(F.col("b").alias("node")))
    degree = _checkpointed(ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    da = degree.select(F.col("node").alias("a"), F.col("degree").alias("da"))
    db = degree.select(F.col("node").alias("b"), F.col("degree").alias("db"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _checkpointed(
        ranked.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
            F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("hi_degree"),
        )
    )
    first = oriented.select("lo", F.col("hi").alias("v"), F.col("hi_degree").alias("dv"))
    second = oriented.select("lo", F.col("hi").alias("w"), F.col("hi_degree").alias("dw"))
    v_before_w = (F.col("dv") < F.col("dw")) | ((F.col("dv") == F.col("dw")) & (F.col("v") < F.col("w")))
    wedges = first.join(second, "lo").where(v_before_w)
    closing = oriented.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
    triangles = wedges.join(closing, ["v", "w"], "left_semi")
    corners = triangles.select(F.explode(F.array("lo", "v", "w")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degree.join(counts, "node", "left").select(
        F.col("node").alias("airport"), "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


ROUTE_TRIANGLES_SQL = """
WITH r AS (
  SELECT DISTINCT least(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS a, greatest(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS b
  FROM flights WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
    AND ORIGIN_AIRPORT <> DESTINATION_AIRPORT),
e AS (SELECT a AS u, b AS v FROM r UNION ALL SELECT b, a FROM r),
deg AS (SELECT u AS airport, count(*) AS degree FROM e GROUP BY u),
tri AS (SELECT e1.u AS airport, count(*) / 2 AS t FROM e e1 JOIN e e2 ON e1.v = e2.u AND e2.v <> e1.u
        JOIN e e3 ON e3.u = e2.v AND e3.v = e1.u GROUP BY e1.u)
SELECT deg.airport, deg.degree, CAST(coalesce(tri.t, 0) AS BIGINT) AS triangles FROM deg LEFT JOIN tri USING (airport)
"""
