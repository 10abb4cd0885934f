"""Mix sources to target weights by repeating or dropping documents at random.

A source that should make up a share of the output gets a mean repetition rate.
Each document draws its number of copies from the Poisson distribution of that
rate, by inverting it at a number that is hashed from the seed and the document:
no state is kept, and every run draws the same.  The copies are then shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.columns import free_names
from aerolytics.session import scratch_path

TEMPERATURE = 0.5

#: Cumulative Poisson probabilities of 0, 1, 2, ... up to far beyond any number that is drawn.
_CUMULATIVE = """
    aggregate(
        sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 20) as int)),
        named_struct('log', -rate, 'sum', exp(-rate), 'all', array(exp(-rate))),
        (a, k) -> named_struct(
            'log', a.log + ln(rate / k),
            'sum', a.sum + exp(a.log + ln(rate / k)),
            'all', array_append(a.all, a.sum + exp(a.log + ln(rate / k)))
        ),
        a -> a.all
    )
"""


def repetition_rates(docs: DataFrame, source: str, weights: DataFrame | None, size: float, temperature: float) -> DataFrame:
    """For each source its ``share`` of the output and the mean ``rate`` of copies.

    weights: columns ``source`` and ``weight``; a source without a positive
    weight gets no copies.  Without weights, a source weighs its number of
    documents to the power ``temperature``, which lifts small sources.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        weights = weights.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").cast("double").alias("weight"))
        counts = counts.join(weights, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted")
    weight = F.greatest("weight", F.lit(0.0))
    total = counts.agg(F.sum("n"), F.sum(weight)).first()
    share = weight / F.lit(float(total[1] or 1.0) or 1.0)
    share = F.coalesce(share, F.lit(0.0))
    return counts.select("source", "n", share.alias("share"), (share * float(total[0] or 0) * size / F.col("n")).alias("rate"))


def uniform(*key: Column | str) -> Column:
    """A number in (0, 1) that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    size: float = 1.0,
    seed: int = 1,
    temperature: float = TEMPERATURE,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Documents repeated to their source's rate, in random order, with ``copy``
    counting a document's copies from 1 (a column of this name is replaced).

    The output has about ``size`` times as many rows as the input.  A null
    source is a source like any other.  Rows with equal keys draw equal numbers.
    The rates are stored first: Spark then knows their size, and sends them to
    the documents unless the sources are very many.
    """
    docs = docs.drop("copy")
    path = scratch_path(docs.sparkSession, "source-rates")
    rates = repetition_rates(docs, source, weights, size, temperature).filter("rate > 0")
    rate_source, cumulative = free_names(docs, "rate source", "cumulative")
    rates.select(F.col("source").alias(rate_source), F.expr(_CUMULATIVE).alias(cumulative)).write.parquet(path)
    rates = docs.sparkSession.read.parquet(path)
    drawn = uniform(F.lit(seed), F.col(key))
    copies = F.size(F.filter(cumulative, lambda p: p < drawn))
    # documents without a key are told apart by what else can be hashed
    content = [c.name for c in docs.schema if not any(t in c.dataType.simpleString() for t in ("map<", "variant"))]
    return (
        docs.join(rates, docs[source].eqNullSafe(rates[rate_source]))
        .select(*(docs[c] for c in docs.columns), F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))).alias("copy"))
        .repartition(F.xxhash64(F.lit(seed), F.col(key), "copy", F.when(F.col(key).isNull(), F.xxhash64(*content))))
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 1), F.col(key), "copy"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that small sources count for more."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
