"""Scan documents for licenses: fixed phrases, and notices that a passage resembles.

Notices are found by a set-similarity join between runs of words and templates.
Line breaks don't count, so wrapped notices are found too.  Words are ordered by
their frequency, rare ones first.  A run that holds enough of a template's words
must hold one of its rarest, so documents and templates meet in an equi-join on
these alone.  The words around such a place rule out most of the pairs that
meet, and for the rest every run through the place is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.columns import free_names

CONTAINMENT = 0.8

#: Phrase, label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: First sentences of common license notices, with the identifier of the license.
#: ``naming`` is a pattern for the words that tell it from similar licenses.
NOTICES = """
    SELECT * FROM VALUES
        ('apache-2.0', 'Licensed under the Apache License, Version 2.0', '^(?=.* apache )(?=.* (license|version) 2 )'),
        ('bsd', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met', ''),
        ('cc-by-4.0', 'This work is licensed under a Creative Commons Attribution 4.0 International License', ' attribution 4 0 '),
        ('cc-by-nc-4.0', 'Licensed under CC BY-NC 4.0', ' by nc 4 0 '),
        ('gpl-3.0', 'This work is licensed under the GNU General Public License, version 3', '^(?=.* gnu general public license )(?=.* (license|version) 3 )'),
        ('gpl-3.0-or-later', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version', '^(?=.* gnu general public license )(?=.* version 3 )(?=.* later version )'),
        ('mit', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files', ''),
        ('mit', 'Released under the MIT License', ' mit '),
        ('mpl-2.0', 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0', '^(?=.* mozilla )(?=.* (license|version|v) 2 )')
        AS notices(label, notice, naming)
"""

_GAP = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"
_WORD = f"[^{_GAP}]+"


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _phrase_pattern(phrase: str) -> str:
    """The words of a phrase as whole words in a row, A-Z as a-z."""
    return f"(?i)(?<![^{_GAP}])" + f"[{_GAP}]+".join(phrase.split()) + f"(?![^{_GAP}])"


def find_phrases(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_base`` (places where a phrase stands), the number of
    the ``first_word`` and ``last_word`` that begins one, and ``base_labels`` (an
    array).  Columns of these names are replaced; a null text counts as empty.
    """
    body = F.coalesce(text, F.lit(""))
    docs = docs.withColumn("n_words", _count(body, _WORD))
    counts, firsts, lasts, labels = [], [], [], []
    # a plain search for one word of each phrase spares most texts the patterns
    likely = reduce(Column.__or__, (F.contains(F.lower(body), F.lit(max(p.split(), key=len))) for p, _ in PHRASES))
    any_phrase = likely & body.rlike("|".join(_phrase_pattern(p) for p, _ in PHRASES))
    for phrase, label in PHRASES:
        pattern = _phrase_pattern(phrase)
        count = _count(body, pattern)
        counts.append(count)
        firsts.append(F.when(count > 0, _count(F.split(body, pattern, 2)[0], _WORD)))
        after = _count(F.element_at(F.split(body, pattern, -1), -1), _WORD)
        lasts.append(F.when(count > 0, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(count > 0, F.lit(label)))
    found = F.when(
        any_phrase,
        F.struct(
            reduce(Column.__add__, counts).alias("n"),
            F.array_min(F.array(*firsts)).alias("first"),
            F.array_max(F.array(*lasts)).alias("last"),
            F.array_sort(F.array_compact(F.array(*labels))).alias("labels"),
        ),
    )
    (phrases,) = free_names(docs, "found phrases")
    docs = docs.withColumn(phrases, found)
    new = {
        "n_base": F.coalesce(F.col(phrases)["n"], F.lit(0).cast("long")),
        "first_word": F.col(phrases)["first"],
        "last_word": F.col(phrases)["last"],
        "base_labels": F.coalesce(F.col(phrases)["labels"], F.array().cast("array<string>")),
    }
    return docs.withColumns(new).drop(phrases)


def _all_words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), f"[{_GAP}]+"), "")


def word_frequencies(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """How often each word of a short ``vocabulary`` occurs in all documents;
    words that don't occur are left out."""
    words = docs.select(F.explode(_all_words(text)).alias("word")).filter(F.col("word").isin(vocabulary))
    return {r[0]: r[1] for r in words.groupBy("word").count().collect()}


def resembling_passages(
    docs: DataFrame, notices: DataFrame, containment: float = CONTAINMENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``label`` and ``score`` of every notice of which some passage holds
    at least the share ``containment`` of the different words.

    A passage is a run of words that is longer than the notice by the same share
    at most.  Its words, in lower case with one space around each, must match the
    notice's pattern ``naming`` if there is such a column.  A notice without words
    matches nothing.  The notices are a fixed list, so their words are few.
    """
    if "naming" not in notices.columns:
        notices = notices.withColumn("naming", F.lit(""))
    notices = notices.withColumn("all", _all_words("notice")).withColumn("words", F.array_distinct("all")).filter("size(words) > 0")
    notices = notices.withColumn("needed", F.ceil(F.size("words") * F.lit(containment) - 1e-9).cast("int"))
    notices = notices.withColumn("reach", F.ceil(F.size("all") / F.lit(containment) - 1e-9).cast("int"))
    vocabulary, reach = notices.agg(F.array_distinct(F.flatten(F.collect_list("words"))), F.max("reach")).first()
    count = word_frequencies(docs, vocabulary or [], text)
    ranked = F.array(*map(F.lit, sorted(vocabulary or (), key=lambda w: (count.get(w, 0), w)))).cast("array<string>")
    rare = F.slice(F.array_intersect(ranked, "words"), F.lit(1), F.size("words") - F.col("needed") + 1)
    sought = notices.withColumn("rare", rare)
    keys = [r[0] for r in sought.select(F.explode("rare")).distinct().collect()]

    places = docs.select(key, _all_words(text).alias("body")).select(key, "body", F.posexplode("body").alias("at", "word"))
    start = F.greatest(F.lit(0), F.col("at") - (reach or 1) + 1)
    around = F.slice("body", start + 1, F.col("at") - start + (reach or 1))
    places = places.filter(F.col("word").isin(keys)).select(key, "word", (F.col("at") - start).alias("at"), around.alias("around"))
    met = places.join(F.broadcast(sought.withColumn("word", F.explode("rare"))), "word")

    def held(passage: Column) -> Column:
        return F.size(F.array_intersect(F.col("words"), passage))

    def named(passage: Column) -> Column:
        return F.rlike(F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" ")), F.col("naming"))

    def judged(passage: Column) -> Column:
        return F.when(named(passage), held(passage))

    first = F.greatest(F.lit(0), F.col("at") - F.col("reach") + 1)
    runs = F.transform(F.sequence(first, "at"), lambda i: judged(F.slice("around", i + 1, F.col("reach"))))
    likely = held(F.slice("around", first + 1, F.col("at") - first + F.col("reach"))) >= F.col("needed")
    return (
        met.withColumn("both", F.when(likely, F.array_max(runs)))
        .filter("both >= needed")
        .select(key, "label", (F.col("both") / F.size("words")).alias("score"))
        .distinct()
    )


def scan_licenses(docs: DataFrame, notices: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Phrases and notices of each document: the columns of ``find_phrases`` plus
    ``labels`` (an array of all labels) and ``score``.

    The score is the largest share of a notice that a passage holds, 1 where a
    phrase stands, and 0 where nothing was found.  Rows with equal keys share
    the notices found in any of them; a null key finds phrases alone.  Columns of
    the names that are added are replaced.
    """
    notice_key, notice_labels, notice_score = free_names(docs, "notice key", "notice labels", "notice score")
    held = resembling_passages(docs, notices, key=key, text=text).groupBy(F.col(key).alias(notice_key))
    held = held.agg(F.collect_set("label").alias(notice_labels), F.max("score").alias(notice_score))
    out = find_phrases(docs, text)
    out = out.join(held, out[key] == held[notice_key], "left")
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce(notice_labels, none)))
    score = F.greatest(F.coalesce(notice_score, F.lit(0.0)), F.when(F.col("n_base") > 0, 1.0).otherwise(0.0))
    return out.withColumn("labels", labels).withColumn("score", score).drop(notice_key, notice_labels, notice_score)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with labels as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs, spark.sql(NOTICES)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
