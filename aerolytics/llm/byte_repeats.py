"""Remove strings that occur more than once in a corpus, byte by byte.

A string of ``width`` bytes is repeated when it also starts at any other place.
A suffix array of the whole corpus would show this, but no machine can sort it.
So each text is first parsed into phrases.  A phrase begins where the hash of a
few bytes is the smallest around, so equal strings are parsed alike wherever they
stand, and a corpus has some fifty times fewer phrases than bytes.  Then:

1. Each slice of texts is a shard.  It sorts the suffixes of its phrases and keeps
   their Burrows-Wheeler transform: the phrase before each suffix.
2. The transforms are merged by refining their interleave.  At first all suffixes
   form one block.  Each round takes every block one phrase back, along the
   transform, so that a block shares one phrase more.  A block is named by a hash
   of what its suffixes share; so all shards agree on it without talking, and one
   sort by name after the last round interleaves them all.
3. A block of one suffix holds nothing repeated.  Where neighbours in a block also
   agree in all bytes around, their common prefix is long enough for each string
   that starts there.  Elsewhere it ends nearby.  There the strings are compared
   a few at a time in the same way, and only what is left then one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.neighbours import compare_neighbours
from aerolytics.llm.words import SECOND_BASE, WINDOW_BASE, mix, signed, slices, span_hashes
from aerolytics.session import stored

WIDTH = 400

#: Bytes that a phrase's place is chosen by.
_SEED = 16
#: Longer texts are read in pieces of this size, which overlap by one string.
_PIECE = 1 << 20
#: Strings that start side by side and are compared together.
_GROUP = 8


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows with their bytes, where each text begins and ends in these, and how
    many bytes of the (only) text come before.  Each string is in one piece."""
    for batch in slices(batches, "text"):
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        if len(raw) <= 2 * _PIECE:
            yield batch, raw, bounds - bounds[0], 0
            continue
        for row, (begin, end) in enumerate(zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0])):
            for at in range(begin, max(begin + 1, end - width + 1), _PIECE):
                piece = raw[at : min(end, at + _PIECE + width - 1)]
                yield batch.slice(row, 1), piece, np.array([0, len(piece)]), at - begin


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def _phrase_starts(raw: np.ndarray, seed: int, spread: int) -> np.ndarray:
    """For each place the one where the first phrase after it begins: that with the
    smallest hash of ``seed`` bytes among the next ``spread`` ones."""
    if len(raw) < seed + spread - 1:
        return np.zeros(0, np.int64)
    sums, at = np.zeros(len(raw) - seed + 1, np.uint64), np.arange(len(raw) - seed + 1, dtype=np.uint64)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(raw) + 1, np.dtype("<u8"), padded, strides=(1,))
    for byte in range(0, seed, 8):
        left = min(8, seed - byte)
        part = eights[byte : byte + len(sums)] & np.uint64((1 << 8 * left) - 1)
        sums = (sums ^ part) * np.uint64(SECOND_BASE)
        sums ^= sums >> np.uint64(32)
    sums *= np.uint64(WINDOW_BASE)
    return (_smallest(sums & np.uint64(0xFFFFFFFF << 32) | at, spread) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _transform(phrases: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of the phrases, sorted by their first ``depth`` phrases, and the
    place of each one in this order.  ``ends`` marks the last phrase of a text."""
    left = np.flatnonzero(ends)[np.cumsum(ends) - ends] - np.arange(len(phrases))
    rank = np.unique(phrases, return_inverse=True)[1]
    known = 1
    while known < depth:
        following = np.where(left >= known, np.roll(rank, -known) + 1, 0)
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        known *= 2
    order = np.argsort(rank, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return order, place


def _blocks(phrases: np.ndarray, ends: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The name of each suffix's block, once it shares ``depth`` phrases."""
    order, place = _transform(phrases, ends, int(depth.max(initial=1)))
    before = order - 1  # the suffix that is one phrase longer; none at the beginning of a text
    moved = (order > 0) & ~ends[before]
    transform, longer = phrases[before][moved], place[before][moved]
    last = ends[order]
    block = np.zeros(len(order), np.uint64)
    names = np.zeros(len(order), np.uint64)
    for shared in range(1, int(depth.max(initial=0)) + 1):
        refined = np.zeros(len(order), np.uint64)
        refined[last] = mix(phrases[order[last]])
        refined[longer] = mix(transform + block[moved] * np.uint64(WINDOW_BASE))
        block = refined
        done = depth[order] == shared
        names[order[done]] = block[done]
    return names


def _suffixes(docs: DataFrame, width: int) -> DataFrame:
    """``block``, ``around`` (hash of all strings that have their first phrase
    here), ``id``, and of these strings the first (``at``), how many follow (``more``)
    and how far its phrase is (``back``)."""
    seed = min(_SEED, max(1, width // 8))
    spread = max(1, (width - seed) // 4)
    reach = width - seed - 2 * (spread - 1)  # equal strings agree in the phrases up to here

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, bounds, before in _pieces(batches, width):
            first = _phrase_starts(raw, seed, spread)
            place = np.arange(len(first))
            text = np.searchsorted(bounds, place, "right") - 1
            inside = place + seed + spread - 1 <= bounds[text + 1]
            starts = np.unique(first[inside])
            if not len(starts):
                continue
            values = mix(raw.astype(np.uint64) + np.uint64(1))
            owner = np.searchsorted(bounds, starts, "right") - 1
            ends = np.append(owner[1:] != owner[:-1], True)
            phrases = span_hashes(values, starts, np.where(ends, starts, np.append(starts[1:], 0)), WINDOW_BASE)
            depth = np.searchsorted(starts, starts + reach, "right") - 1 - np.arange(len(starts))
            depth = np.minimum(depth, np.flatnonzero(ends)[np.cumsum(ends) - ends] - np.arange(len(starts)))
            # strings that begin between two phrases belong to the second one
            string = place[inside & (place + width <= bounds[text + 1])]
            used, head, count = np.unique(first[string], return_index=True, return_counts=True)
            if not len(used):
                continue
            head = string[head]
            suffix = np.searchsorted(starts, used)
            around = span_hashes(values, head, head + count - 1 + width, SECOND_BASE) + (used - head).astype(np.uint64) * np.uint64(WINDOW_BASE)
            columns = [
                signed(_blocks(phrases, ends, depth)[suffix]),
                signed(around),
                batch.column("id").take(pa.array(owner[suffix])),
                pa.array((head - bounds[owner[suffix]] + before).astype(np.int32)),
                pa.array((count - 1).astype(np.int32)),
                pa.array((used - head).astype(np.int32)),
            ]
            yield pa.record_batch(columns, ["block", "around", "id", "at", "more", "back"])

    return docs.mapInArrow(found, f"block long, around long, id {docs.schema['id'].dataType.simpleString()}, at int, more int, back int")


def _strings(docs: DataFrame, width: int, group: int) -> DataFrame:
    """The strings in the ``places`` of a text, in groups of neighbours.

    Groups are counted from the phrase that their strings belong to, so equal
    strings are in equal groups.  ``shared`` is a hash of what all strings of a
    group have in common, and ``hashes`` has one of each string; the other columns
    are those of ``_suffixes``.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, bounds, before in _pieces(batches, width):
            places = batch.column("places")
            at, more, back = (c.to_numpy().astype(np.int64) for c in places.flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            phrase = bounds[row] + at + back - before
            # strings by their distance from the phrase, as far as they are in this piece
            far = np.minimum(back, phrase - bounds[row])
            near = np.maximum(back - more, phrase + width - bounds[row + 1])
            count = np.maximum(far // group - near // group + 1, 0) * (far >= near)
            which = np.repeat(np.arange(len(row)), count)
            step = (near // group)[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            last, first = np.maximum(near[which], step * group), np.minimum(far[which], step * group + group - 1)
            row, phrase = row[which], phrase[which]
            start, size = phrase - first, first - last + 1
            values = mix(raw.astype(np.uint64) + np.uint64(1))
            common = phrase - step * group
            shared = signed(span_hashes(values, common, common - group + 1 + width, WINDOW_BASE))
            around = span_hashes(values, start, start + size - 1 + width, SECOND_BASE) + (common - start).astype(np.uint64) * np.uint64(WINDOW_BASE)
            offsets = np.concatenate([[0], np.cumsum(size)])
            each = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
            hashes = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), signed(span_hashes(values, each, each + width, SECOND_BASE)))
            begins = pa.array((start - bounds[row] + before).astype(np.int32))
            columns = [shared, signed(around), batch.column("id").take(pa.array(row)), begins, pa.array((size - 1).astype(np.int32)), shared, hashes]
            yield pa.record_batch(columns, ["block", "around", "id", "at", "more", "shared", "hashes"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(found, f"block long, around long, id {id_type}, at int, more int, shared long, hashes array<long>")


def _merged(suffixes: DataFrame, name: str) -> DataFrame:
    """The rows whose block isn't theirs alone: ``repeated`` ones agree with another
    in all bytes around, ``open`` ones have a neighbour that doesn't."""
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema if f.name not in ("block", "around"))
    # ranges over several columns: a block that very many texts share goes to many tasks
    ordered = suffixes.repartitionByRange("block", "around", "id", "at").sortWithinPartitions("block", "around")
    return stored(ordered.mapInArrow(compare_neighbours("block", "around"), f"{kept}, repeated boolean, open boolean"), name)


def repeated_bytes(docs: DataFrame, width: int = WIDTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``ranges``, an array of the byte ranges (start, end) in which every
    byte belongs to a repeated string.  They may overlap."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    suffixes = _merged(_suffixes(docs, width), "suffixes")
    places = suffixes.filter("open").groupBy(F.col("id").alias("open id"))
    places = places.agg(F.collect_set(F.struct("at", "more", "back")).alias("places"))
    texts = docs.join(places, F.col("id").eqNullSafe(F.col("open id"))).drop("open id")
    strings = _merged(_strings(texts, width, min(_GROUP, width)), "strings")

    single = strings.filter("open").select("id", "at", "shared", F.posexplode("hashes").alias("place", "hash"))
    twice = single.groupBy("shared", "hash").agg(F.count("*").alias("n")).filter("n > 1")
    single = single.join(twice, ["shared", "hash"], "left_semi").select("id", (F.col("at") + F.col("place")).alias("start"), F.lit(0).alias("more"))
    whole = [t.filter("repeated").select("id", F.col("at").alias("start"), "more") for t in (suffixes, strings)]
    found = whole[0].union(whole[1]).union(single)
    return found.groupBy("id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("more") + width).alias("end"))).alias("ranges"))


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of each document with ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``: its UTF-8 bytes outside repeated strings.  As a character may
    be cut, these are bytes, not text.

    Repeated strings are removed wherever they stand, the first place included.
    Texts shorter than ``width`` stay whole; a null text is empty.  Equal rows are
    copies of each other.  Rows that share a key but not the text lose the places
    found in any of them.
    """
    ranges = repeated_bytes(docs, width, key, text).withColumnRenamed("id", "range id")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = docs.join(ranges, F.col("id").eqNullSafe(F.col("range id")), "left").drop("range id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = [_outside(*row) for row in zip(batch.column("text"), batch.column("ranges"))]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["id"].dataType.simpleString()
    cuts = rows.mapInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cuts.withColumnRenamed("id", key)


def _outside(text: pa.Scalar, ranges: pa.Scalar) -> tuple[int, int, int, bytes]:
    """Bytes of the text, removed ones, removed runs, and what is left."""
    raw = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
    if not ranges.is_valid:
        return len(raw), 0, 0, raw.tobytes()
    starts, ends = (c.to_numpy() for c in ranges.values.flatten())
    depth = np.zeros(len(raw) + 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(raw)), 1)
    np.add.at(depth, np.minimum(ends, len(raw)), -1)
    removed = np.cumsum(depth[:-1]) > 0
    spans = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].sum())
    return len(raw), int(removed.sum()), int(spans), raw[~removed].tobytes()


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its bytes, those inside repeated strings, and a digest of
    the bytes that are left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cuts = remove_repeated_bytes(docs)
    return cuts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
