"""Remove passages that occur more than once in a corpus, wherever they start.

A passage of ``width`` words counts as repeated when the same words stand at any
other place.  Hashing every window of the corpus would cost a row for each word.
Instead, only windows at the places of a difference cover are hashed: for any
two places, some shift below the period brings both into the cover.  So two
equal passages always hold two equal short windows, the anchors, at the same
distance from their starts.

Sorted by hash, equal anchors are neighbours.  Each comes with a hash of all
words that a passage around it could reach.  Where neighbours agree in that too,
every passage around them is repeated.  Where they don't, the match ends nearby,
and the passages around the anchor are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.columns import free_names
from aerolytics.llm.neighbours import compare_neighbours
from aerolytics.llm.words import BLANK_SEPARATED, SECOND_BASE, WINDOW_BASE, Words, signed, slices, span_hashes
from aerolytics.session import scratch_path

WIDTH = 35

#: Perfect difference sets: every shift below the period is a difference of two of these.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def _period(width: int) -> int:
    """The longest period that leaves anchors of two fifths of a passage."""
    return max(p for p in COVERS if 5 * (width - p + 1) >= 2 * width)


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """``anchor`` (hash), ``around`` (hash of its reach), ``id`` and ``at`` (word) of each anchor."""
    period = _period(width)
    covered = np.isin(np.arange(period), COVERS[period])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), BLANK_SEPARATED)
            text = words.text_of()
            first, last = words.first[text], words.first[text + 1]
            start = np.arange(len(text))
            chosen = covered[(start - first) % period] & (start + width - period + 1 <= last) & (last - first >= width)
            start, text, first, last = start[chosen], text[chosen], first[chosen], last[chosen]
            left, right = np.maximum(first, start - period + 1), np.minimum(last, start + width)
            around = span_hashes(words.hash, left, right, SECOND_BASE) + (start - left).astype(np.uint64) * np.uint64(WINDOW_BASE)
            yield pa.record_batch(
                [
                    signed(span_hashes(words.hash, start, start + width - period + 1, WINDOW_BASE)),
                    signed(around),
                    batch.column("id").take(pa.array(text)),
                    pa.array((start - first).astype(np.int32)),
                ],
                ["anchor", "around", "id", "at"],
            )

    return docs.mapInArrow(found, f"anchor long, around long, id {docs.schema['id'].dataType.simpleString()}, at int")


def _passages(docs: DataFrame, width: int) -> DataFrame:
    """Two hashes, ``id`` and ``start`` of each passage around the anchors ``places``."""
    period = _period(width)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), BLANK_SEPARATED)
            places = batch.column("places")
            text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            start = (words.first[text] + places.flatten().to_numpy())[:, None] - np.arange(period)
            fits = (start >= words.first[text][:, None]) & (start + width <= words.first[text + 1][:, None])
            start = np.unique(start[fits])
            text = np.searchsorted(words.first, start, "right") - 1
            hashes = [signed(span_hashes(words.hash, start, start + width, base)) for base in (WINDOW_BASE, SECOND_BASE)]
            at = pa.array((start - words.first[text]).astype(np.int32))
            yield pa.record_batch([*hashes, batch.column("id").take(pa.array(text)), at], ["hash1", "hash2", "id", "start"])

    return docs.mapInArrow(found, f"hash1 long, hash2 long, id {docs.schema['id'].dataType.simpleString()}, start int")


def repeated_ranges(docs: DataFrame, width: int = WIDTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``ranges``, an array of the word ranges (start, end) in which
    every word belongs to a repeated passage.  They may overlap, and an end may
    lie beyond the text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    anchors, passages = scratch_path(spark, "anchors"), scratch_path(spark, "passages")
    # ranges over all columns: anchors of a passage that very many documents hold go to many tasks
    (
        _anchors(docs, width)
        .repartitionByRange("anchor", "around", "id", "at")
        .sortWithinPartitions("anchor", "around")
        .mapInArrow(compare_neighbours("anchor", "around"), f"id {docs.schema['id'].dataType.simpleString()}, at int, repeated boolean, open boolean")
        .write.parquet(anchors)
    )
    found = spark.read.parquet(anchors)
    places = found.filter("open").groupBy(F.col("id").alias("open id")).agg(F.collect_set("at").alias("places"))
    around = docs.join(places, F.col("id").eqNullSafe(F.col("open id"))).drop("open id")
    _passages(around, width).write.parquet(passages)
    around = spark.read.parquet(passages)
    twice = around.groupBy("hash1", "hash2").agg(F.count("*").alias("n")).filter("n > 1")
    around = around.join(twice, ["hash1", "hash2"], "left_semi")
    reach = found.filter("repeated").select("id", F.greatest(F.lit(0), F.col("at") - _period(width) + 1).alias("start"), (F.col("at") + width).alias("end"))
    return (
        reach.union(around.select("id", "start", F.col("start") + width))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )


def remove_repeats(docs: DataFrame, width: int = WIDTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and, as their text, the words
    that are left with one space between them (columns of these names are
    replaced).

    Repeated passages are removed wherever they stand, the first place included.
    Texts of fewer words than ``width`` stay whole; a null text becomes empty.
    Equal rows are copies of each other.  Rows that share a key but not the text
    lose the places found in any of them.
    """
    docs = docs.drop("n_words", "n_removed")
    range_id, cuts = free_names(docs, "range id", "ranges")
    ranges = repeated_ranges(docs, width, key, text).select(F.col("id").alias(range_id), F.col("ranges").alias(cuts))
    zero = F.lit(0).cast("long")
    out = docs.join(ranges, docs[key].eqNullSafe(ranges[range_id]), "left").drop(range_id)
    out = out.withColumns({"n_words": zero, "n_removed": zero})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts, n_words, n_removed = [], [], []
            for body, ranges in zip(batch.column(text), batch.column(cuts)):
                words = (body.as_buffer().to_pybytes() if body.is_valid else b"").split()
                kept = words
                if ranges.is_valid:
                    pairs = ranges.values.flatten()
                    kept = _outside(words, pairs[0].to_numpy(), pairs[1].to_numpy())
                texts.append(b" ".join(kept).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
            new = {text: pa.array(texts, batch.schema.field(text).type), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], schema=batch.schema)

    return out.mapInArrow(cut, out.schema).drop(cuts)


def _outside(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The words outside all ranges."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(words)), 1)
    np.add.at(depth, np.minimum(ends, len(words)), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, those inside repeated passages, and a digest
    of the words that are left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
