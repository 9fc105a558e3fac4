"""Phrase mining against plain counts.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import ROWS, SCHEMA
from marquee.llm import phrases


def plain_collocations(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for at in range(len(words)):
                counts[lang or "und"].update(tuple(words[at:end]) for end in range(at + 1, min(at + longest, len(words)) + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and own[p[i:j]] <= a}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["a", "B", "c", "é", "dd", "The", "x" * 70, "中文"]
    rows = []
    for _ in range(50):
        parts = [draw.choice(words) + draw.choice(["", "", "", ".", ", "]) for _ in range(draw.randint(0, 80))]
        rows.append((draw.choice([" ", "\t", "\n", "  "]).join(parts), draw.choice(["en", "en", "de", None])))
    return [*rows, (None, "en"), ("", None), (" .,", None)]


@pytest.mark.parametrize("listed", [phrases.LISTED_WORDS, 4, 0])
def test_collocations_equal_plain_counts(spark, texts, listed):
    """Also when most words are too many to list: they are then spelled."""
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    got = sorted(tuple(row) for row in phrases.collocations(docs, 3, 5, 40, listed).collect())
    assert got == plain_collocations(texts, 3, 5, 40)


def test_odd_documents(spark, docs):
    got = sorted(tuple(row) for row in phrases.collocations(docs, 2, 3, 100).collect())
    assert got == plain_collocations([(row[1], row[2]) for row in ROWS], 2, 3, 100)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtree_counts():
    """Suffixes of the made-up words a, b and c: counts are sums of leaves, and rare phrases are
    given only if all their words are hot."""
    a, b, c = (phrases.Codes.character(k) for k in range(3))
    rows = [("en", a + b, 2), ("en", a + b + a, 3), ("en", a + b + c, 1), ("en", b + a, 4), ("fr", b + a, 1), ("fr", c + a, 1)]
    got = list(phrases.grow_subtrees(iter(rows), 4, {"en": set(), "fr": {a, b}}))
    assert got == [("en", a + b, 2, 6), ("en", b + a, 2, 4), ("fr", b + a, 2, 1)]
    assert phrases.prefix_end(a + b + c, {a}) == 2 and phrases.prefix_end(a + b, {a, b}) == 2
