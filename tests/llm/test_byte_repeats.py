"""Repeated strings against a count of all strings, on small made-up texts."""

import random
from collections import Counter

import pytest

from aerolytics.llm import byte_repeats


def all_strings(docs, width):
    raw = [(key, (text or "").encode()) for key, text in docs]
    count = Counter(t[a : a + width] for _, t in raw for a in range(len(t) - width + 1))
    rows = []
    for key, text in raw:
        gone = bytearray(len(text))
        for a in range(len(text) - width + 1):
            if count[text[a : a + width]] > 1:
                gone[a : a + width] = b"\x01" * width
        spans = len([r for r in bytes(gone).split(b"\x00") if r])
        rows.append((key, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(rows, key=str)


def shared_texts(seed, width):
    """Made-up texts that share strings around the given width."""
    rnd = random.Random(seed)
    make = lambda n: "".join(rnd.choice("abcdeé \n") for _ in range(n))
    passages = [make(n) for n in (width // 2, width - 8, width, width + 3, 2 * width, 5 * width)]
    texts = ["".join(rnd.choice([make(rnd.randrange(1, width)), rnd.choice(passages)]) for _ in range(rnd.randrange(1, 8))) for _ in range(60)]
    texts += [t[: len(t) // 2] + "#" + t[len(t) // 2 :] for t in texts[:20]] + texts[:3]
    return texts + [None, "", "x", "x" * 3000, "ab" * 900, "ab" * 900 + "c", make(width), "é" * width]


@pytest.mark.parametrize("width", [400, 60, 9])
def test_removed_bytes_match_all_strings(spark, width, monkeypatch):
    docs = list(enumerate(shared_texts(width, width)))
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, byte_repeats.remove_repeated_bytes(rows, width).collect()), key=str) == all_strings(docs, width)


def test_pieces_of_long_texts(spark):
    # a made-up text of several pieces; one string stands across the border of two
    line = "".join(random.Random(1).choices("abcdefgh", k=3_500_000))
    docs = [(1, line), (2, "-" + line[byte_repeats._PIECE - 300 : byte_repeats._PIECE + 200] + "-")]
    found = {r.doc_id: r for r in byte_repeats.remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (found[1].n_removed, found[1].n_spans, found[2].n_removed, found[2].kept) == (500, 1, 500, b"--")


def test_no_documents(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
