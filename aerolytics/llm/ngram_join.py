"""Group documents whose sets of word n-grams are similar, without a miss.

Two documents are linked when the Jaccard similarity of their sets reaches a
limit.  The join works on sets whose n-grams are in one global order, rare ones
first:

1. Two similar sets share an n-gram among the first few of each.  Only these
   prefixes are compared, and equal sets count as one.
2. Sets that share a prefix n-gram are candidates, unless their lengths or the
   position of the n-gram rule a link out.  They are paired at the first n-gram
   they share, not at each.
3. Candidates of one set are sorted, so that they form a trie: sets that start
   alike stand together, and the overlap of their common start is counted once.
   A subtree whose remaining n-grams can't reach the limit is skipped.  Whole sets
   are built only for the pairs that signatures of a bit or two per n-gram leave.

A group of very many near copies would have a square of pairs.  But only its
connected component is asked for.  So each set is first linked to one likely
partner, and then only pairs from different components are left to check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.llm.components import components
from aerolytics.llm.words import BLANK_SEPARATED, SECOND_BASE, WINDOW_BASE, Words, mix, signed, slices, span_hashes
from aerolytics.session import scratch_path

WIDTH, PERCENT = 5, 80
_SLOTS = 1 << 18
_LEVEL_BITS = 5
#: How many sets of a group are compared with all its others in one round; grows by this factor.
_PROBES, _GROWTH = 1000, 32
_CHUNK = 1000


def _ngram_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the n-grams of each of _SLOTS hash slots are, in few levels.

    The counts cover all documents, in a table of fixed size.  An n-gram that is
    frequent enough to stand out lifts its slot above the usual load.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros(_SLOTS, np.int64)
        for batch in slices(batches, "text"):
            hashes = _ngrams(Words(batch.column("text"), BLANK_SEPARATED, lower=True), width)[1]
            load += np.bincount((hashes % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        used = np.flatnonzero(load)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(load[used])], ["slot", "n"])

    loads = docs.select("text").mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    load = np.zeros(_SLOTS)
    load[loads["slot"].to_numpy()] = loads["n"].to_numpy()
    usual = np.median(load)
    return np.log2(1 + np.maximum(0, load - usual) / (1 + np.sqrt(usual))).clip(0, (1 << _LEVEL_BITS) - 1).astype(np.uint8)


def _ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each n-gram; a short text is one as a whole."""
    start, end = words.windows(width, whole_short_texts=True)
    return words.text_of()[start], span_hashes(words.hash, start, end, WINDOW_BASE)


def _ordered_sets(texts: pa.Array, width: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: where its n-grams begin in the second array, which holds the
    distinct ones in global order, and a hash of its set."""
    text, hashes = _ngrams(Words(texts, BLANK_SEPARATED, lower=True), width)
    level = levels[(hashes % np.uint64(_SLOTS)).astype(np.int64)].astype(np.uint64)
    grams = (level << np.uint64(63 - _LEVEL_BITS)) | (hashes >> np.uint64(1 + _LEVEL_BITS))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    text, grams = text[new], grams[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    total = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams * np.uint64(SECOND_BASE)), out=total[1:])
    return first, grams.view(np.int64), mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """values[start:start + length] for each row as a list column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picked = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values[picked]))


def _signatures(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set a row of bits, at least as many as it has n-grams and a power
    of two: each n-gram flips the bit that its hash names."""
    n = np.diff(first)
    longs = 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
    starts = np.cumsum(longs) - longs
    bits = np.repeat(starts * 64, n) + (grams & np.repeat(longs * 64 - 1, n))
    odd = np.bincount(bits, minlength=int(longs.sum()) * 64) & 1
    return _lists(np.packbits(odd.astype(np.uint8)).view(np.int64), starts, longs)


def _least_difference(one: Column, other: Column) -> Column:
    """How many n-grams at least are in only one of two sets: each changes one bit
    of their signatures.  The longer signature is folded to the other's length."""

    def xor(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b)

    def folded(bits: Column, to: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        halves = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), xor)
        return F.when(F.size(bits) == 2 * F.size(to), halves).otherwise(bits)

    changed = F.zip_with(folded(one, other), folded(other, one), lambda a, b: F.bit_count(xor(a, b)))
    return F.when(F.size(one).between(F.size(other) / 2, F.size(other) * 2), F.aggregate(changed, F.lit(0), lambda a, b: a + b)).otherwise(0)


def _sets(docs: DataFrame, width: int, percent: int, levels: np.ndarray, whole: bool) -> DataFrame:
    """Add ``node`` (hash of the set), ``n`` (its size) and ``grams``: the whole
    ordered set, or the prefix that any similar set shares a part of.  With a
    prefix comes the ``signature`` of the whole set."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, grams, node = _ordered_sets(batch.column("text"), width, shared.value)
            n = np.diff(first)
            length = n if whole else np.where(n > 0, n + -(percent * n) // 100 + 1, 0)
            columns = {"id": batch.column("id"), "node": signed(node), "n": pa.array(n), "grams": _lists(grams, first[:-1], length)}
            if not whole:
                columns["signature"] = _signatures(grams, first)
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(built, f"id {id_type}, node long, n long, grams array<long>" + ("" if whole else ", signature array<long>"))


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The smallest overlap of two linked sets of these sizes."""
    return F.ceil((n + m) * percent / (100.0 + percent) - 1e-9)


def _shared_ngrams(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over rows (``gram``, ``node``, ``at``, ``n``)
    sorted by n-gram and set.

    It keeps each set of an n-gram once, if others share the n-gram.  Where just two
    do, their sizes and the n-gram's positions must allow a link; if they don't here,
    they don't at a later n-gram either.  N-grams at the ends of a batch may go on
    beyond it and always stay.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            gram, node, at, n = (batch.column(c).to_numpy() for c in ("gram", "node", "at", "n"))
            if not len(gram):
                continue
            new = np.append((gram[0], node[0]) != last, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))
            last = gram[-1], node[-1]
            ends = (gram == gram[0]) | (gram == gram[-1])
            rows = np.flatnonzero(new)
            gram, left, n = gram[rows], (n - at)[rows], n[rows]
            first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(gram)])
            size = np.diff(np.append(first, len(gram)))
            kept = np.repeat(size > 1, size)
            two = first[size == 2]
            needed = -(-percent * (n[two] + n[two + 1]) // (100 + percent))
            kept[two] = kept[two + 1] = np.minimum(left[two], left[two + 1]) >= needed
            yield batch.take(pa.array(rows[kept | ends[rows]]))

    return shared


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets (``node``, ``n``, ``grams``) are
    similar enough.

    The sets b of one a are walked as a trie.  An a with very many b is split:
    each part gets a copy of a's set.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / F.lit(_CHUNK)).cast("int").alias("parts"))
    probes = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"), F.lit(0).alias("order"))
    walked = pairs.join(parts, "a").select("a", F.pmod(F.hash("b"), "parts").alias("part"), "b", F.lit(1).alias("order"))
    rows = probes.union(walked).join(sets.select(F.col("node").alias("b"), "n", "grams"), "b")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = path = np.zeros(0, np.int64)
        probe_n = 0
        overlap = np.zeros(1, np.int64)  # of the path's first n-grams with the probe, as far as counted
        for batch in batches:
            grams, offsets = batch.column("grams").values.to_numpy(), batch.column("grams").offsets.to_numpy()
            order, sizes = batch.column("order").to_numpy(), batch.column("n").to_numpy()
            similar = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                own, n = grams[offsets[row] : offsets[row + 1]], int(sizes[row])
                if not order[row]:
                    probe, probe_n, path, overlap = own.copy(), n, own[:0], overlap[:1]
                    continue
                shared = min(len(own), len(overlap) - 1)
                differs = np.flatnonzero(own[:shared] != path[:shared])
                depth = int(differs[0]) if len(differs) else shared
                needed = -(-percent * (n + probe_n) // (100 + percent))
                path, overlap = own, overlap[: depth + 1]
                passed = np.searchsorted(probe, own[depth - 1]) if depth else 0
                if overlap[-1] + min(n - depth, probe_n - passed) < needed:
                    continue
                at = np.searchsorted(probe, own[depth:])
                found = probe[np.minimum(at, len(probe) - 1)] == own[depth:]
                overlap = np.concatenate([overlap, overlap[-1] + np.cumsum(found)])
                similar[row] = overlap[-1] >= needed
            path = path.copy()
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar))

    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", "order", "grams")
    return rows.select("a", "b", "order", "n", "grams").mapInArrow(walk, "a long, b long")


def similar_groups(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Words are lower-cased (A-Z) and end at blanks.  n_shingles counts the distinct
    runs of ``width`` words; a shorter text is one run.  component_id is the
    smallest key that is reached over links.  A text without words has no links
    and its own key.  A document without a key joins the group of an equal text,
    if there is one.  Rows with equal keys are compared one by one.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    levels = _ngram_levels(docs, width)
    prefixes = stored(_sets(docs, width, percent, levels, whole=False), "prefixes")

    # n-grams that several sets have in their prefix, one of those with the same sets
    members = (
        prefixes.filter("id is not null")
        .select(F.posexplode("grams").alias("at", "gram"), "node", "n")
        .select("gram", "node", "at", "n")
        .repartitionByRange("gram", "node")
        .sortWithinPartitions("gram", "node")
        .mapInArrow(_shared_ngrams(percent), "gram long, node long, at int, n long")
    )
    members = stored(members, "members")
    groups = members.groupBy("gram").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
    groups = groups.filter("size > 1").groupBy("size", "x", "y").agg(F.min("gram").alias("gram"))
    # "before" is the n-gram of the same set that comes before in this table
    before = F.lag("gram").over(Window.partitionBy("node").orderBy("gram"))
    members = stored(members.join(groups.select("gram"), "gram").withColumn("before", before), "groups")

    # of equal sets, the document with the smallest key stands for all
    leaders = prefixes.filter("id is not null").join(members.select("node").distinct(), "node", "left_semi").groupBy("node")
    leaders = stored(leaders.agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("bits")), "leaders")

    def linked(pairs: DataFrame) -> DataFrame:
        """Most pairs are ruled out by their signatures; only the rest needs whole sets."""
        for side in ("a", "b"):
            pairs = pairs.join(leaders.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("bits").alias(f"{side}_bits")), side)
        most = F.col("a_n") + F.col("b_n") - 2 * _needed(F.col("a_n"), F.col("b_n"), percent)
        pairs = stored(pairs.filter(_least_difference(F.col("a_bits"), F.col("b_bits")) <= most).select("a", "b"), "likely-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        chosen = stored(leaders.join(nodes, "node", "left_semi").select("id").distinct(), "likely-texts")
        sets = _sets(docs.join(chosen, "id", "left_semi"), width, percent, levels, whole=True)
        return stored(_similar_pairs(pairs, sets, percent), "links")

    def possible(other_n: str, other_at: str) -> Column:
        """Whether lengths and positions allow a link, if this is the first n-gram that both have."""
        most = F.least(F.col("n") - F.col("at"), F.col(other_n) - F.col(other_at))
        return most >= _needed(F.col("n"), F.col(other_n), percent)

    # link each set to the likeliest partner: of its groups' foremost sets, the most frequent one
    foremost = F.min(F.struct("at", "node", "n"))
    centres = members.groupBy("gram").agg(foremost.alias("c")).select("gram", F.col("c.node").alias("a"), F.col("c.at").alias("a_at"), F.col("c.n").alias("a_n"))
    likely = members.join(centres, "gram").filter(F.col("node") != F.col("a")).filter(possible("a_n", "a_at"))
    likely = likely.groupBy("node", "a").count().groupBy("node").agg(F.max(F.struct("count", "a")).alias("best"))
    links = linked(likely.select("best.a", F.col("node").alias("b")))
    groups_of = components(links)

    probes = _PROBES
    while True:
        # what is left: groups with members of several components
        members = members.drop("component").join(groups_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = members.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
        members = stored(members.join(split.select("gram"), "gram", "left_semi"), "groups")
        if members.isEmpty():
            break
        # sets of small components first: once all others are checked, the largest one needs no check
        sizes = members.groupBy("gram", "component").agg(F.count("*").alias("size"))
        order = Window.partitionBy("gram").orderBy("size", "component", "at", "node")
        chosen = members.join(sizes, ["gram", "component"]).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= probes)
        chosen = stored(chosen.select("gram", *(F.col(c).alias(f"a_{c}") for c in ("node", "n", "at", "component", "before"))), "probes")
        # two sets with the same n-gram before this one meet there already
        first = F.coalesce(F.col("before") != F.col("a_before"), F.lit(True))
        pairs = members.join(chosen, "gram").filter("component != a_component").filter(first & possible("a_n", "a_at"))
        pairs = stored(pairs.select(F.col("a_node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
        new = linked(pairs)
        if not new.isEmpty():
            links = links.union(new)
            groups_of = components(links)
        members = members.join(chosen.select("gram", F.col("a_node").alias("node")), ["gram", "node"], "left_anti")
        probes *= _GROWTH

    named = prefixes.filter("n > 0").groupBy("node").agg(F.min("id").alias("least")).join(groups_of, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    out = prefixes.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without near duplicates: of each group the one with the smallest
    key stays.  Documents without words or without a key all stay."""
    groups = similar_groups(docs, key=key, text=text)
    path = scratch_path(docs.sparkSession, "duplicates")
    groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("duplicate")).distinct().write.parquet(path)
    duplicates = docs.sparkSession.read.parquet(path)
    return docs.join(duplicates, docs[key] == duplicates["duplicate"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
