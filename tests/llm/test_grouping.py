"""Exact copies, near copies, shards and packing against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from conftest import ROWS, SCHEMA
from marquee.llm import exact_dedup, packing, sharding, simhash
from marquee.llm.components import connected_components


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[fold(text)].append(doc_id)
    for keep, choose in (("smallest", min), ("largest", max)):
        want = Counter((doc_id, choose(i for i in ids if i is not None) if any(ids) else None, len(ids))
                       for ids in groups.values() for doc_id in ids)
        got = exact_dedup.find_copies(docs, keep).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4, 6, 7, 8, 9, 10]


def test_one_row_stays_for_each_text(spark):
    rows = [(1, "a"), (1, "A"), (1, "b"), (2, "a"), (None, "c"), (None, "c"), (None, "a"), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for keep, of_a in (("smallest", 1), ("largest", 2)):
        left = exact_dedup.drop_copies(docs, keep).collect()
        assert Counter((r.doc_id, fold(r.text)) for r in left) == Counter([(of_a, "a"), (1, "b"), (None, "c"), (3, "")])


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", fold(text))
    if not words:
        return 0
    runs = [words[k:k + 3] for k in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(sorted(set(values)), 2):
        if (a ^ b).bit_count() <= 3:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {v: find(v) for v in values}


def test_fingerprints(docs):
    texts = [row[1] for row in ROWS]
    assert [simhash.fingerprint(t.encode() if t else None) for t in texts] == list(map(plain_fingerprint, texts))
    got = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    assert len(simhash.group_near_copies(docs).collect()) == len(ROWS)
    assert got[1].component_id == got[2].component_id == 1
    assert got[4].component_id == got[5].component_id == got[6].component_id == 4
    assert got[7].component_id == got[8].component_id == 7
    assert got[4].fingerprint == 0


def test_one_row_stays_of_each_group_of_near_copies(spark):
    """Made-up texts: two ids come with a near copy and with a text of their own."""
    long = " ".join(f"word{k}" for k in range(300))
    other = " ".join(f"other{k}" for k in range(300))
    rows = [(1, long), (2, long + " end"), (2, other), (2, long + " end"), (None, long), (None, "alone here"), (5, None),
            (5, ""), (None, "alone twice"), (None, "alone twice"), (7, "seven"), (7, "seven")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    got = Counter((row.doc_id, row.text or "") for row in left.collect())
    assert got == Counter([(1, long), (2, other), (None, "alone here"), (5, ""), (None, "alone twice"), (7, "seven")])
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_anchors_lose_no_link(spark):
    draw = random.Random(5)
    values = []
    for _ in range(150):  # chains and dense groups of near fingerprints
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            values.append(value)
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                value ^= 1 << bit
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.find_links(spark.createDataFrame([(v,) for v in set(signed)], "fingerprint long"), 3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_components(values)
    same = {frozenset(v for v in want if want[v] == r) for r in set(want.values())}
    got = defaultdict(set)
    for unsigned, value in zip(values, signed):
        got[roots.get(value, value)].add(unsigned)
    assert {frozenset(group) for group in got.values()} == same


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 501)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{k: 0 for k in range(200)}, 500: 500, 501: 500}


def test_minimax_cuts():
    draw = random.Random(3)
    for _ in range(200):
        sizes = np.array([draw.randint(0, 30) for _ in range(draw.randint(1, 9))])
        shards = draw.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
                   for cuts in combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)])) == best


def test_shards(docs, spark):
    got = sharding.assign_shards(docs, 3).collect()
    assert len(got) == len(ROWS)
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    by_id = {row.doc_id: row for row in got}
    assert by_id[4].shard == by_id[5].shard and by_id[4].size == 1 and by_id[4].text_crc32 == 0
    assert by_id[3].text_crc32 == zlib.crc32(ROWS[2][1].encode()) and by_id[3].size == len(ROWS[2][1].encode()) + 1
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), 3).count() == 0


def test_packing(docs, spark, tokenizer):
    length = 64
    packed = packing.pack_documents(docs, tokenizer, length, with_ids=True)
    rows = packed.collect()
    plain = Tokenizer.from_file(tokenizer)
    want = Counter((row[0], tuple([*plain.encode(row[1] or "", add_special_tokens=False).ids, 1])) for row in ROWS)
    pieces = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == row.length <= length and zlib.crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id].append((row.piece, row.start, tuple(ids.tolist())))
    for doc_id, ids in want:
        own = sorted(set(pieces[doc_id]))
        assert sum((part for _, _, part in own), ()) == ids
        assert [start for _, start, _ in own] == list(range(0, len(ids), length))
        assert len(pieces[doc_id]) == len(own) * want[doc_id, ids]
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= length
    total = sum(row.length for row in rows)
    assert len(places) <= total / length * 1.02 + 1
    assert sum(len(r.ids) // 4 for r in packing.sequences(packed).collect()) == total
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_forgotten_words_are_encoded_again(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "MEMO_BYTES", 1000)
    with open(tokenizer, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    for k in range(20):
        text = " ".join(f"Word{j} both." for j in range(k, k + 9))
        want = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode([text.encode()])[0], "<u4").tolist() == want
        assert tokens.size < 10_000


@pytest.mark.parametrize("text", ["A<|startoftext|>b <|STARTOFTEXT|>.", "H̱e. it's, 12.5, ...,. a b é.", "<| |> '. DON'T, İ."])
def test_word_tokens_equal_text_tokens(text, tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        got = packing.WordTokens(file.read()).encode([text.encode()])[0]
    assert np.frombuffer(got, "<u4").tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
