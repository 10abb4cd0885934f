"""Group the spelling variants of words, such as slips of the keyboard.

Two words are near when one letter is inserted, deleted or replaced.  Each word
is a path in a trie, and its reverse a path in a second one.  A word cut at some
place is then a pair of numbers: the node where its beginning ends in the first
trie, and the node where its end begins in the second.  Words that differ in one
letter have the same pair once that letter is skipped; a word that lacks it has
this pair without skipping any.  So equal pairs give all near words, and no word
is compared with another one letter by letter.

A node's number is a 64-bit hash of the path to it, so all tasks agree on it and
no table of nodes is kept.  A pair holds one word for each letter at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.words import SECOND_BASE, WINDOW_BASE, Words, mix, signed, slices, span_hashes, word_hashes
from aerolytics.session import stored

MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHOLE, _SKIPPED, _SKIPPED_AGAIN = 0, 1, 2


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` of each run of Latin letters; A-Z are lower-cased.
    A null text has none."""
    runs = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    words = docs.select(F.col(key), F.explode(runs).alias("word"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return words.withColumn("word", lowered)


def _pairs(vocabulary: DataFrame) -> DataFrame:
    """The node pairs of each word (``id``), whole or with one letter skipped.

    A letter that equals the one before it leaves the same word when skipped, so
    it is marked: only one of them counts as deleted.
    """
    everything = np.ones(256, bool)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            words = Words(batch.column("word"), everything, hashed=False)
            letter = np.flatnonzero((words.raw & 0xC0) != 0x80)
            after = np.append(letter[1:], len(words.raw))
            row = np.searchsorted(words.bounds, letter, "right") - 1
            same = word_hashes(words.raw, letter, after)
            again = np.append(False, (same[1:] == same[:-1]) & (row[1:] == row[:-1]))
            # each letter skipped, a cut before each letter, and one after the last
            rows = np.arange(batch.num_rows)
            owner = np.concatenate([row, row, rows])
            begin = np.concatenate([letter, letter, words.bounds[1:]])
            end = np.concatenate([after, letter, words.bounds[1:]])
            kind = np.concatenate([np.where(again, _SKIPPED_AGAIN, _SKIPPED), np.full(len(owner) - len(row), _WHOLE)])
            values = mix(words.raw.astype(np.uint64) + np.uint64(1))
            yield pa.record_batch(
                [
                    signed(span_hashes(values, words.bounds[owner], begin, WINDOW_BASE)),
                    signed(span_hashes(values, end, words.bounds[owner + 1], SECOND_BASE)),
                    batch.column("id").take(pa.array(owner)),
                    pa.array(kind.astype(np.int32)),
                ],
                ["prefix", "suffix", "id", "kind"],
            )

    return vocabulary.select("id", "word").mapInArrow(numbered, "prefix long, suffix long, id long, kind int")


def _near(pairs: DataFrame) -> DataFrame:
    """For each word with near ones: how many, and the smallest id among them."""
    pairs = pairs.repartition("prefix", "suffix")
    shared = pairs.groupBy("prefix", "suffix").agg(F.count("*").alias("words")).filter("words > 1")  # few are
    pairs = pairs.join(shared, ["prefix", "suffix"], "left_semi")
    skipped = F.sort_array(F.collect_list(F.when(F.col("kind") != _WHOLE, F.struct("id", "kind"))))
    groups = pairs.groupBy("prefix", "suffix").agg(skipped.alias("skipped"), F.min(F.when(F.col("kind") == _WHOLE, F.col("id"))).alias("whole"))
    deleted = F.filter("skipped", lambda word: word["kind"] == _SKIPPED)

    def near(own: Column, n: Column, best: Column) -> Column:
        return F.struct(own.alias("id"), n.cast("long").alias("n_near"), best.alias("best"))

    def of_skipped(word: Column) -> Column:
        whole = F.when(word["kind"] == _SKIPPED, F.col("whole"))
        first, second = F.get("skipped", F.lit(0))["id"], F.get("skipped", F.lit(1))["id"]
        other = F.when(first == word["id"], second).otherwise(first)
        return near(word["id"], F.size("skipped") - 1 + whole.isNotNull().cast("int"), F.least(other, whole))

    of_whole = near(F.col("whole"), F.size(deleted), F.get(deleted, F.lit(0))["id"])
    found = groups.select(F.inline(F.concat(F.transform("skipped", of_skipped), F.array(of_whole)))).filter("n_near > 0 AND id IS NOT NULL")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where the forms (``id``, ``form``) lead in the end.

    Each turn doubles the steps taken, and counts at least double with each
    step, so few turns are needed.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(further, "root", "left").select("id", "root", "next"), "roots")
        if further.filter("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("id", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times or
    more, from a table with a row for each occurrence.

    n: occurrences.  n_near: near words.  form: the most frequent near word (the
    smallest of equals), if it is ``min_ratio`` times as frequent, else null.
    form_n: its occurrences.  root: the word that following the forms ends at.
    Words are compared as they are written.  Null words don't count.
    """
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counts = counts.filter((F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count))
    # ids follow the order of preference among near words
    ranked = counts.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    vocabulary = stored(ranked, "vocabulary")
    near = vocabulary.join(_near(_pairs(vocabulary)), "id", "left")
    best = vocabulary.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(best, "best", "left")
    frequent = F.col("form_n") >= min_ratio * F.col("n")
    found = stored(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(frequent, F.col(c)).alias(c) for c in ("best", "form", "form_n"))), "near-words")
    roots = _roots(found.filter("best IS NOT NULL").select("id", F.col("best").alias("form")))
    names = vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    out = found.join(roots.join(names, "root").select("id", "root_word"), "id", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
