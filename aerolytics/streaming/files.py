"""Keeping reports current as delivered flight files arrive.

The file source records in its checkpoint which files it has handed to a
micro-batch.  Each micro-batch publishes the counts of its own files once, under
its number, and the report is the sum of all published counts.  So after any stop
a restart resumes with no file counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerolytics.operators import top_n
from aerolytics.plans.flights import enrich_flights, operated_flights
from aerolytics.sources.flight_files import read_flight_files
from aerolytics.sources.tables import path_exists
from aerolytics.streaming.sinks import append_batch, batch_committed, overwrite_table, read_batches

COUNTS_SCHEMA = StructType([StructField("AIRPORT_NAME_ORIGIN", StringType()), StructField("COUNT", LongType())])


def arriving_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``path`` of each file under ``root`` (any depth), once, as a stream.
    The files themselves aren't read."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select("path")


def refresh_top_airports(
    spark: SparkSession,
    root: str,
    airports: DataFrame,
    airlines: DataFrame,
    report_table: str,
    state_dir: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Keep the busiest-origin report current over every file delivered so far.

    The files of a micro-batch are read by ``read_flight_files``, as in a batch
    job: the first line of each is its header, whatever it says.  Their operated
    flights are counted per origin name, and the top ``n`` of all counts are
    written to ``report_table`` (an empty report until the first file arrives).
    """
    counts_table = f"{state_dir.rstrip('/')}-counts"

    def report() -> DataFrame:
        counts = read_batches(spark, counts_table, COUNTS_SCHEMA).groupBy("AIRPORT_NAME_ORIGIN").agg(F.sum("COUNT").alias("COUNT"))
        return top_n(counts, "COUNT", "TOP_N", "desc", n, tie_columns=["AIRPORT_NAME_ORIGIN"])

    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch_committed(spark, counts_table, batch_id):
            paths = [row.path for row in batch.collect()]
            flights = operated_flights(read_flight_files(spark, root, paths)) if paths else None
            if flights is not None:
                prepared = enrich_flights(flights, airports, airlines)
                append_batch(prepared.groupBy("AIRPORT_NAME_ORIGIN").agg(F.count("FLIGHT_NUMBER").alias("COUNT")), counts_table, batch_id)
        overwrite_table(report(), report_table)

    options = trigger or {"availableNow": True}
    files = arriving_files(spark, root, max_files_per_trigger)
    query = files.writeStream.foreachBatch(process).option("checkpointLocation", state_dir).trigger(**options).start()
    if options.get("availableNow") or options.get("once"):
        query.awaitTermination()
        if not path_exists(spark, report_table):
            overwrite_table(report(), report_table)
