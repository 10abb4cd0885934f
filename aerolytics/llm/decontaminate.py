"""Find and remove passages of benchmark items in training text.

The words of all items form a generalised suffix automaton.  Document words
stream through it, and at every word it knows the longest run of words ending
there that occurs in some item.  A run of ``width`` words, or the whole of a
shorter item, is a hit; its words are marked, and spans can be cut out.

Items are few next to the documents.  They are still taken in blocks of
BLOCK_WORDS words, one automaton each, so the memory of a task stays bounded
however many items there are; documents pass through the blocks one after the
other, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolytics.llm.words import ALPHANUMERIC, WINDOW_BASE, Words, slices, span_hashes

BLOCK_WORDS = 200_000
GRAM = 4
_FILTER_BITS = 20
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class ItemAutomaton:
    """Suffix automaton over the word hashes of items.

    State 0 is the start.  Each state stands for word runs that end at the same
    places; ``length`` is the longest of them, ``link`` leads to the next
    shorter ones.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], width: int):
        self.width = width
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: list[set[str]] = [set()]
        whole: dict[int, set[str]] = {}
        grams = [GRAM, width]
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word, owners)
            if 0 < len(words) < width:
                whole.setdefault(last, set()).add(item)
                grams.append(len(words))
        # walk every item again: its id belongs to each run it holds
        for item, words in items:
            state = 0
            for word in words:
                state = at = self.next[state][word]
                while at > 0 and item not in owners[at]:
                    owners[at].add(item)
                    at = self.link[at]
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        #: For each state the state of its runs' last ``width`` words, if they are that long.
        self.window = [-1] * len(self.link)
        #: For each state the short items that its runs end with, as (words, ids).
        self.short: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.link)
        for state in order:
            link = self.link[state]
            if self.length[state] >= width:
                self.window[state] = self.window[link] if self.length[link] >= width else state
            own = ((self.length[state], frozenset(whole[state])),) if state in whole else ()
            self.short[state] = self.short[link] + own
        self.owners = {s: frozenset(owners[s]) for s in set(self.window) - {-1}}
        # no hit holds a run of words whose hash is missing from this table
        self.gram = min(grams)
        self.shortest = min(grams[1:])
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        for _, words in items:
            values = np.array(words, np.uint64)
            starts = np.arange(max(0, len(values) - self.gram + 1))
            self.known[self._slot(values, starts)] = True

    def _extend(self, last: int, word: int, owners: list[set[str]]) -> int:
        """Append a word to the item whose words so far end in state ``last``."""
        ready = self.next[last].get(word)
        if ready is not None and self.length[ready] == self.length[last] + 1:
            return ready
        if ready is not None:
            return self._split(last, word, ready, owners)
        state = self._add({}, self.length[last] + 1, 0, owners)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            ready = self.next[at][word]
            whole = self.length[ready] == self.length[at] + 1
            self.link[state] = ready if whole else self._split(at, word, ready, owners)
        return state

    def _split(self, at: int, word: int, state: int, owners: list[set[str]]) -> int:
        """Give the shorter runs of a state, those reached from ``at``, a state of their own."""
        new = self._add(dict(self.next[state]), self.length[at] + 1, self.link[state], owners)
        self.link[state] = new
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _add(self, following: dict[int, int], length: int, link: int, owners: list[set[str]]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        owners.append(set())
        return len(self.next) - 1

    def _slot(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (span_hashes(values, starts, starts + self.gram, WINDOW_BASE) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, first word, end) of the stretches that can hold a hit at all."""
        starts, _ = words.windows(self.gram)
        starts = starts[self.known[self._slot(words.hash, starts)]]
        if not len(starts):
            return
        text = np.searchsorted(words.first, starts, "right") - 1
        breaks = np.flatnonzero((np.diff(starts) > 1) | (np.diff(text) > 0)) + 1
        for a, b in zip(np.concatenate([[0], breaks]), np.concatenate([breaks, [len(starts)]])):
            if b - a + self.gram - 1 >= self.shortest:
                yield int(text[a]), int(starts[a]), int(starts[b - 1]) + self.gram

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, frozenset]]:
        """(first word, end, item ids) of each window that occurs in the stream."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.width:
                yield at - self.width, at, self.owners[self.window[state]]
            for length, items in self.short[state]:
                if length <= matched:
                    yield at - length, at, items


def automata(items: DataFrame, width: int, item_id: str, text: str) -> Iterator[ItemAutomaton]:
    """One automaton for each block of items, read one after the other."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        words = Words(pa.array([row[1]], pa.string()), ALPHANUMERIC, lower=True).hash.tolist()
        if block and size + len(words) > BLOCK_WORDS:
            yield ItemAutomaton(block, width)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    if size:
        yield ItemAutomaton(block, width)


def mark_items(
    docs: DataFrame, items: DataFrame, width: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add to each document ``n_words``, ``spans`` (marked words, as disjoint
    ranges in order) and ``items`` (ids of the items with a hit, distinct).

    Columns of these names are replaced.  A null or empty text has no words and
    no spans; items without words never hit; an item without an id marks words
    but isn't listed; equal items are all listed.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "spans", "items").withColumns(
        {"n_words": F.lit(None).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    )
    schema = out.schema
    for automaton in list(automata(items, width, item_id, item_text)) or [None]:
        shared = spark.sparkContext.broadcast(automaton)

        def marked(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                yield _mark(batch, shared.value, text)

        out = out.mapInArrow(marked, schema)
    return out


def _mark(batch: pa.RecordBatch, automaton: ItemAutomaton | None, text: str) -> pa.RecordBatch:
    words = Words(batch.column(text), ALPHANUMERIC, lower=True)
    names = batch.schema.names
    spans, items = batch.column("spans"), batch.column("items")
    found: dict[int, tuple[list, set]] = {}
    for row, start, end in automaton.stretches(words) if automaton else ():
        first = int(words.first[row])
        for a, b, ids in automaton.hits(words.hash[start:end].tolist()):
            ranges, known = found.setdefault(row, ([], set()))
            ranges.append((start - first + a, start - first + b))
            known |= ids
    if found:
        spans, items = spans.to_pylist(), items.to_pylist()
        for row, (ranges, known) in found.items():
            spans[row] = _joined(ranges + [(s["start"], s["end"]) for s in spans[row]])
            items[row] = sorted(known.union(items[row]) - {None})
    new = {"n_words": pa.array(words.count, pa.int64()), "spans": spans, "items": items}
    columns = [pa.array(new[n], f.type) if isinstance(new.get(n), list) else new.get(n, batch.column(n)) for n, f in zip(names, batch.schema)]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _joined(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges as disjoint ones in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def marked_words() -> Column:
    """How many words the spans of a document hold."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_items(
    docs: DataFrame, items: DataFrame, width: int = 10, max_share: float = 0.5, text: str = "text"
) -> DataFrame:
    """Cut marked words out of the texts; drop documents that are marked for
    more than ``max_share`` of their words.

    All other documents stay as they are, the empty ones included.  A column
    ``n_chars`` is kept in step with the text.
    """
    schema = docs.schema
    own = {c: f"own {c}" for c in ("n_words", "spans", "items") if c in docs.columns}
    marked = mark_items(docs.withColumnsRenamed(own), items, width, text)
    marked = marked.filter(marked_words() <= max_share * F.col("n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = [i for i, n in enumerate(batch.column("spans").value_lengths().to_pylist()) if n]
            at = batch.schema.get_field_index(text)
            if rows:
                words = Words(batch.column(text), ALPHANUMERIC, lower=True, hashed=False)
                texts = batch.column(text).to_pylist()
                for row in rows:
                    first, left, kept = words.first[row], words.bounds[row], []
                    for span in batch.column("spans")[row].as_py():
                        kept.append(words.raw[left : words.start[first + span["start"]]].tobytes())
                        left = words.end[first + span["end"] - 1]
                    texts[row] = b"".join([*kept, words.raw[left : words.bounds[row + 1]].tobytes()]).decode()
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    out = marked.mapInArrow(cut, marked.schema)
    if "n_chars" in schema.names:
        changed = F.size("spans") > 0
        out = out.withColumn("n_chars", F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(schema["n_chars"].dataType))
    return out.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in schema.names))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: words, words inside benchmark passages, and the items
    these come from (their number and a digest of their ids)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        marked_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (marked_words() > 0).alias("contaminated"),
    )
