"""Quality rules on documents, and on the hosts that they come from.

Simple counts of each text decide whether it fails by itself.  The failures are
then summed by host.  A host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so a host with few documents isn't
judged by these alone.  Documents of a host whose shrunk rate is over a limit
are rejected with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.words import BLANK_SEPARATED, WINDOW_BASE, Words, mix, repeated, slices, span_hashes, sums, word_hashes
from aerolytics.session import scratch_path

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MAX_HOST_FAILURES = 0.5

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LEAD = (np.arange(256) & 0xC0) != 0x80


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of STATS and ``base_failed`` to each document (columns of
    these names are replaced).

    n_words: words between blanks.  word_chars: their characters.  n_symbols:
    characters ``#*$%&|<>``.  n_dup_lines: lines with a word that equal an
    earlier line.  n_repeat_words: words in runs of three that occur again in
    the text.  A null or empty text counts 0 everywhere, and so fails.
    """
    out = docs.drop(*STATS).withColumns({c: F.lit(0).cast("long") for c in STATS})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            new = dict(zip(STATS, _stats(Words(batch.column(text), BLANK_SEPARATED))))
            columns = [pa.array(new[n]) if n in new else batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.mapInArrow(counted, out.schema).withColumn("base_failed", failed)


def _stats(words: Words) -> Iterator[np.ndarray]:
    yield words.count
    yield sums(_LEAD[words.raw] & BLANK_SEPARATED[words.raw], words.bounds)
    yield sums(_SYMBOL[words.raw], words.bounds)

    def within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        return mix(hashes + text.astype(np.uint64) * np.uint64(WINDOW_BASE))

    breaks = np.flatnonzero(words.raw == 10)
    start = np.sort(np.concatenate([words.bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([words.bounds[1:], breaks]))
    word = np.searchsorted(words.start, start)
    filled = word < np.searchsorted(words.start, end)
    line_text = (np.searchsorted(words.first, word[filled], "right") - 1)
    lines = within(word_hashes(words.raw, start[filled], end[filled]), line_text)
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), np.int64)
    again[first] = 0
    yield np.bincount(line_text, again, len(words.count)).astype(np.int64)

    start, end = words.windows(3)
    twice = start[repeated(within(span_hashes(words.hash, start, end, WINDOW_BASE), words.text_of()[start]))]
    covered = np.zeros(len(words.start), bool)
    for step in range(3):
        covered[twice + step] = True
    yield sums(covered, words.first)


def host_verdicts(stats: DataFrame, host: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """For each host: documents, failures, the shrunk failure rate and whether
    it is ``host_rejected``.  Documents without a host form no host.

    The prior is a beta distribution with the mean and the spread that the
    hosts' own rates have, less the spread expected from their sizes alone.
    """
    hosts = (
        stats.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failures"))
    )
    rate = F.col("host_failures") / F.col("host_docs")
    spread = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    mean, variance, by_chance = (x or 0.0 for x in spread)
    strength = 1e6  # hosts that differ by chance alone, or not at all
    if 0 < mean < 1 and variance > mean * (1 - mean) * by_chance:
        strength = min(strength, max(1.0, mean * (1 - mean) / (variance - mean * (1 - mean) * by_chance) - 1))
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_failure_rate", shrunk).withColumn("host_rejected", F.col("host_failure_rate") > max_failures)


def drop_poor(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Documents that pass the rules and whose host isn't rejected, unchanged.

    The rejected hosts are stored first: Spark then knows their size and sends
    them to the documents, unless they are many.
    """
    own = {c: f"own {c}" for c in (*STATS, "base_failed") if c in docs.columns}
    path = scratch_path(docs.sparkSession, "rejected-hosts")
    stats = text_stats(docs.select(F.col(host).alias("host"), F.col(text).alias("text"))).drop("text")
    host_verdicts(stats, "host").filter("host_rejected").select(F.col("host").alias("rejected host")).write.parquet(path)
    good = text_stats(docs.withColumnsRenamed(own), text).filter(~F.col("base_failed"))
    rejected = docs.sparkSession.read.parquet(path)
    good = good.join(rejected, good[own.get(host, host)] == rejected["rejected host"], "left_anti")
    return good.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document; the source stands for the host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    path = scratch_path(spark, "text-stats")
    text_stats(docs).drop("text").write.parquet(path)
    stats = spark.read.parquet(path)
    hosts = host_verdicts(stats, "source")
    kept = ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return stats.join(hosts, stats["source"] == hosts["host"], "left").select(
        "doc_id", *STATS, "base_failed", kept.alias("kept"), "source", "host_failure_rate"
    )
