"""Phrases against counts of all runs of words, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from aerolytics.llm import collocations


def all_runs(docs, longest, min_count, top):
    count, total = Counter(), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                count.update((lang or "und", *words[a : a + size]) for a in range(len(words) - size + 1))
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    inside = {
        (p[0], *p[a : a + size]): a
        for p, n in phrases.items() for size in range(2, len(p) - 1) for a in range(1, len(p) - size + 1)
        if 100 * n >= 50 * count[(p[0], *p[a : a + size])]
    }
    rows = []
    for p, a in phrases.items():
        if p not in inside:
            cuts = [(count[p[: k + 1]], count[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            rows.append((p[0], -score, -a, " ".join(p[1:]), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows, key=lambda row: (*row[:3], row[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase, -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("longest, top", [(3, 2000), (3, 7), (4, 2000)])
def test_phrases_match_all_runs(spark, longest, top):
    rnd = random.Random(longest)
    words = ["New", "york", "the", "\x01", "éa", "é", "a", "a\x02", "b", "zz", "\U0001f600", "￮"]
    make = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  \t", ". ", "\n", " , "]) for _ in range(n))
    docs = [(rnd.choice(["en", "de\n", "old en", None]), make(rnd.choice([0, 1, 2, 50, 400]))) for _ in range(150)]
    docs += [("en", None), ("fr", ""), (None, "y" * 70_000), ("en", "new york city. " * 500)]
    rows = spark.createDataFrame([(i, *d, "other") for i, d in enumerate(docs)], "doc_id long, lang string, text string, phrase string")
    found = sorted(map(tuple, collocations.collocations(rows, longest, top=top).collect()))
    assert found == sorted(all_runs(docs, longest, 10, top)) and len(found) > 10


def test_counts_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_019  # stands for counts that no test can hold as text
    runs = [("en", "", 0, 9 * big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 2), ("en", "a b", 2, big)]
    made = spark.createDataFrame(runs, "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "frequent_runs", lambda *_: made)
    row = collocations.collocations(made).first()
    assert row.score == 10**6 * big * big // ((big + 1) * (big + 2))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
