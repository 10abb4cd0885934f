"""Find word pairs and triples that belong together, such as names and set phrases.

The texts form a graph: its nodes are the runs of one word less than the longest
phrase, and each run of the longest length is an edge from one node to the node
that overlaps it.  Only edges are counted and shuffled.  What flows out of a node
is the count of its run, once the runs that end with their piece of text are
added; these are counted as edges without a next word.  Shorter runs follow in
the same way.  Sorted as text, all edges out of a node are neighbours, so one
pass over sorted rows finds all counts.

Where one edge takes half of a node's flow or more, the node is only a part of a
longer path: the path is compacted to its longest phrase, and the node dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.llm.words import SECOND_BASE, WINDOW_BASE, Words, mix, signed, slices, span_hashes, word_hashes
from aerolytics.session import stored

LONGEST, MIN_COUNT, TOP = 3, 10, 2000
MAX_SHARE_PERCENT = 50

#: Edges that a task counts together before it sends them on.
_TOGETHER, _ROWS = 1 << 20, 10_000
_PARTS = 64
_SPACE, _END_OF_LANGUAGE = 0x20, 0x0A
#: Documents that are read to find out how edges are spread.
_SAMPLE = 4000
#: Where the hash of a first, second and third word begins in a place, and the bits from there on.
_SHIFTS = (0, 24, 48, 64)
_BELOW = np.array([(1 << 64 - shift) - 1 for shift in _SHIFTS], np.uint64)

_PIECE_END = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_IN_WORD = ~_PIECE_END & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] for each pair as text."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(picked))


def _edges(docs: DataFrame, longest: int, bounds: list[int]) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: the run of ``longest`` words that starts at
    each word, or what is left of its piece, with a space after each word.  The
    empty run counts all words.

    ``place`` orders edges by their first words: hashes of the first, the second
    and the third word stand in its upper, middle and lower bits.  ``part`` is the
    range of places between ``bounds`` that it lies in.
    """

    def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Language, place, hash, begin and end of each run, and the bytes these are in."""
        words = Words(batch.column("text"), _IN_WORD, lower=True)
        text, size = words.text_of(), words.end - words.start
        # the same words with one space after each
        first = np.concatenate([[0], np.cumsum(size + 1)])
        spaced = np.full(first[-1], _SPACE, np.uint8)
        letter = np.arange(size.sum())
        before = np.cumsum(size) - size
        spaced[letter + np.repeat(np.arange(len(size)), size)] = words.data[letter + np.repeat(words.start - before, size)]
        piece = np.concatenate([[0], np.cumsum(_PIECE_END[words.data])])[words.start] + text
        last = np.minimum(np.searchsorted(piece, piece, "right"), np.arange(len(size)) + longest)
        lang = np.array([zlib.crc32(name.encode()) for name in batch.column("lang").to_pylist()], np.uint64)[text]
        hashes = mix(words.hash + lang * np.uint64(SECOND_BASE))
        place = hashes & ~_BELOW[1]
        for after in (1, 2):
            follows = np.flatnonzero(np.arange(len(size)) + after < last)
            place[follows] |= hashes[follows + after] >> np.uint64(_SHIFTS[after]) & _BELOW[after] & ~_BELOW[after + 1]
        return text, place, span_hashes(hashes, np.arange(len(size)), last, WINDOW_BASE), first[:-1], first[last], spaced

    def counted(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        langs = pa.concat_arrays([lang.take(pa.array(text)) for lang, (text, *_) in held])
        before = np.cumsum([0] + [len(r[5]) for _, r in held[:-1]])
        place, hashes = (np.concatenate([r[i] for _, r in held]) for i in (1, 2))
        begin, end = (np.concatenate([r[i] + at for (_, r), at in zip(held, before)]) for i in (3, 4))
        data = np.concatenate([r[5] for _, r in held])
        _, one, n = np.unique(hashes, return_index=True, return_counts=True)
        order = np.argsort(place[one])  # alike edges side by side take less room in the shuffle
        one, n = one[order], n[order]
        for at in range(0, len(one), _ROWS):
            some = one[at : at + _ROWS]
            phrase = _cut(data, begin[some], end[some]).cast(pa.string())
            yield edges(langs.take(pa.array(some)), phrase, n[at : at + _ROWS], place[some])
        totals = langs.value_counts()
        yield edges(totals.field(0), pa.array([""] * len(totals)), totals.field(1).to_numpy(), np.zeros(len(totals), np.uint64))

    def edges(lang: pa.Array, phrase: pa.Array, n: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        part = np.searchsorted(np.array(bounds, np.int64), place.view(np.int64)).astype(np.int32)
        return pa.record_batch([lang, phrase, pa.array(n.astype(np.int64)), signed(place), pa.array(part)], ["lang", "phrase", "n", "place", "part"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches, "text"):
            held.append((batch.column("lang"), runs(batch)))
            if sum(len(r[0]) for _, r in held) >= _TOGETHER:
                yield from counted(held)
                held = []
        if held:
            yield from counted(held)

    return docs.mapInArrow(found, "lang string, phrase string, n long, place long, part int")


def _flows(longest: int, min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over sorted edges: the counts of all runs of
    up to ``longest`` words, without most of those that stay below ``min_count``.

    Runs whose words have equal hashes in ``place`` may be mixed, so they are
    dropped or returned together.  Those at the first or last row of a batch may
    go on in another one, so they are always returned, and all parts have to be
    added.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("key").cast(pa.large_string())
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            n, place = batch.column("n").to_numpy(), batch.column("place").to_numpy().view(np.uint64)
            breaks, spaces = np.flatnonzero(data == _END_OF_LANGUAGE), np.flatnonzero(data == _SPACE)
            head = breaks[np.searchsorted(breaks, bounds[1:]) - 1]  # words hold no line ends
            first = np.searchsorted(spaces, head)
            length = np.searchsorted(spaces, bounds[1:]) - first
            empty = np.flatnonzero(length == 0)
            yield pa.record_batch([_cut(data, bounds[empty], head[empty] + 1).cast(pa.string()), pa.array(n[empty])], ["key", "n"])
            for level in range(1, longest + 1):
                row = np.flatnonzero(length >= level)
                if not len(row):
                    continue
                alike = place[row] & ~_BELOW[min(level, 3)]
                group = np.flatnonzero(np.append(True, alike[1:] != alike[:-1]))
                kept = np.add.reduceat(n[row], group) >= min_count
                kept[[0, -1]] = True
                row = row[np.repeat(kept, np.diff(np.append(group, len(row))))]
                end = spaces[first[row] + level - 1]
                run = word_hashes(data, bounds[row], end)
                start = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
                total = np.add.reduceat(n[row], start)
                yield pa.record_batch([_cut(data, bounds[row][start], end[start]).cast(pa.string()), pa.array(total)], ["key", "n"])

    return summed


def _bounds(docs: DataFrame, longest: int, parts: int) -> list[int]:
    """Places that cut the edges in about equal parts, from a sample of documents.
    They only decide which task counts an edge."""
    share = min(1.0, max(_SAMPLE, 20 * parts) / max(1, docs.count()))
    sample = _edges(docs.sample(share, seed=1), longest, [])
    at = [i / parts for i in range(1, parts)]
    return (sample.agg(F.percentile_approx("place", at, 10_000).alias("at")).first()["at"] or []) if at else []


def frequent_runs(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` of every run of up to
    ``longest`` words that occurs ``min_count`` times or more.  The run of no
    words counts all words of a language.

    A-Z are lower-cased.  Words end at spaces and tabs; runs also end at
    ``.,;:!?`` and line ends.  A null language is called ``und``.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = _edges(docs, longest, _bounds(docs, longest, parts))
    edges = edges.select("part", "place", F.concat("lang", F.lit("\n"), "phrase").alias("key"), "n").repartitionById(parts, "part")
    parts = edges.drop("part").sortWithinPartitions("place", "key").mapInArrow(_flows(longest, min_count), "key string, n long")
    runs = parts.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    phrase = F.substring_index("key", "\n", -1)
    language = F.substring("key", F.lit(1), F.length("key") - F.length(phrase) - 1)
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return runs.select(language.alias("lang"), phrase.alias("phrase"), size.alias("size"), "n")


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    max_share_percent: int = MAX_SHARE_PERCENT,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much
    more often they occur than their parts suggest.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and
    ``r`` times.  Its score is 1,000,000 a^2 / (l r), rounded down, for the cut
    with the lowest score (the first of equals).  ``n`` counts the language's
    words.  Phrases are dropped if a longer one holds them in
    ``max_share_percent`` of their places or more.  Equal scores are ranked by
    ``a``, then by phrase.  Null and empty texts have no phrases.
    """
    runs = stored(frequent_runs(docs, longest, min_count, text, lang), "word-runs")
    phrases = runs.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))

    # a longer phrase that holds most places of this one is one word longer, or holds such a phrase itself
    word = F.split("phrase", " ")
    inner = F.explode(F.array(*(F.array_join(F.slice(word, F.lit(at), F.col("size") - 1), " ") for at in (1, 2))))
    longer = phrases.filter("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").filter(F.expr(f"longer IS NULL OR 100 * longer < {max_share_percent} * a"))

    cuts = phrases.select("lang", "phrase", "a", "size", word.alias("word"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    left = F.array_join(F.slice("word", F.lit(1), F.col("cut")), " ").alias("left")
    right = F.array_join(F.slice("word", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right")
    cuts = cuts.select("lang", "phrase", "a", "cut", left, right)
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # products of counts may pass 64 bits
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in "alr")
    cuts = cuts.withColumns({"above": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "below": l * r})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    scored = scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    # the best of each part of a language first, as one language may hold most phrases
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = runs.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
