"""Page texts, conversations, benchmark passages, and the three models."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from conftest import LONG, ROWS, SCHEMA
from marquee.llm import chat, contamination, language_model, quality, toxicity
from marquee.llm.main_text import Page, extract_main_text, main_text
from marquee.llm.queries import conversation_digests


def test_main_text(spark):
    story = "<p>First,  long&nbsp;enough &amp; plain: it has commas, stops. And more.</p><p>Short.</p>"
    want = "A title First, long enough & plain: it has commas, stops. And more. Short."
    pages = {
        f"<html><head><title>x</title></head><body><nav><a>Home</a></nav><article><h1>A <b>title</b></h1>{story}</article>"
        "<footer>&copy; us, all rights.</footer></body></html>": want,
        f"<body><div class='menu'><li>One<li>Two</div><div id=content><h1>A title</h1>{story}<div class='comments'><p>I, for one, "
        "disagree with all of it, sadly.</p></div></div><aside>Buy, buy, buy.</aside><script>if (a<b) '</p>'</script>": want,
        "just text": "just text", "": "", "<nav>menu</nav>": "", "<p>cut off &am": "cut off &am",
    }
    for html, text in pages.items():
        assert main_text(html) == text
    rows = spark.createDataFrame([(html,) for html in [*pages, None]], "html string")
    assert [r[0] for r in rows.select(extract_main_text(F.col("html"))).collect()] == [*pages.values(), ""]


STORY = ("<p>The firm said on Monday that it would grow, hire and build. Nobody had expected this, to be honest.</p>"
         "<p>Short.</p>")
TOLD = "The firm said on Monday that it would grow, hire and build. Nobody had expected this, to be honest. Short."


def test_tag_paths_choose_the_text(monkeypatch):
    # Made-up pages whose markup doesn't name their parts.
    pages = {
        f"<body><div><li>Home<li>News</div><h1>T</h1><div>{STORY}</div><div><li>About<li>Jobs</div>": f"T {TOLD}",
        f"<div><ul><li>Home</li></ul><h1>T</h1>{STORY}<ul><li>One</li><li>Two</li></ul></div>": f"T {TOLD} One Two",
        f"<h2>Not this</h2><h1>T</h1><p class=by>By A</p><div>{STORY}</div><div><a>More</a> <a>News</a></div>": f"T By A {TOLD}",
        f"<div><a>Home</a></div><h1>T</h1><table><tr><td>{STORY}</td></tr></table>": f"T {TOLD}",
    }
    assert [main_text(html) for html in pages] == list(pages.values())
    monkeypatch.setattr("marquee.llm.main_text.path_scores", lambda page, texts: ({b.path: 1.0 for b, _ in texts}, set()))
    assert not any(main_text(html) == text for html, text in pages.items())


def test_names_of_page_parts():
    html = (f"<article class='post has-comments'><h1>T</h1>{STORY}<p class='share-price'>ACME 12.10</p><div class='share-buttons'>Share"
            "</div></article><div class='comment-list'><p>I, for one, disagree with all of it, sadly, and so on.</p></div>")
    assert main_text(html) == f"T {TOLD} ACME 12.10"


def test_unclosed_items_do_not_nest():
    page = Page("<ul>" + "<li>item" * 8000 + "</ul><table>" + "<tr><td>a<td>b" * 2000)
    assert len(page.blocks) == 12000 and len(page.open) < 8 and len(page.leaves) < 8


def test_conversations_read_back(spark):
    # Made-up turns: control strings, odd roles, long turns, a missing number and a repeated row.
    draw = random.Random(2)
    tricky = ["<|end|>", "<\\|end|>", "a<|start|>user<|message|>", "$1 \\ <", "", "é\n한", "<<|end|>", "</s>[INST] ok [/INST]"]
    turns = []
    for conv_id in (1, 2, None, 4):
        for turn in range(draw.choice((1, 5, 300))if conv_id != 2 else 700):
            role = "system" if turn == 0 and conv_id != 4 else draw.choice(("user", "assistant", None, "a<|message|>b"))
            turns.append((conv_id, turn, role, draw.choice([*tricky, None, "word " * draw.randint(1, 900)])))
    turns += [(2, None, "user", "no number"), turns[-1]]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(conversations)
    read = chat.read_turns(windows).orderBy("window").collect()
    low = -1
    for conv_id in (1, 2, None, 4):
        own = sorted((t for t in turns if t[0] == conv_id),
                     key=lambda t: (low if t[1] is None else t[1], t[2] or "", t[3] or ""))
        want = [(role or "", text or "") for _, _, role, text in own]
        assert [tuple(t) for r in read if r.conv_id == conv_id for t in r.turns] == want
        assert [t for r in read if r.conv_id == conv_id for t in r.targets] == [x for role, x in want if role == "assistant"]
    for row in windows.where("conv_id = 2 and window > 0").collect():
        assert row.n_repeated >= 0 and row.formatted.startswith("<|start|>")
    assert conversation_digests(conversations).count() == 4
    assert conversation_digests(conversations.limit(0)).count() == 0


def test_windows_fill_the_budget_and_repeat_the_last_turns(spark):
    # Made-up turns, given by their numbers of words; each has three more tokens.
    sizes = {1: [10, 900, 1000, 60], 2: [10, 1500, 20, 300, 400, 20, 30, 1900, 1990, 5], 3: [3000, 4]}
    turns = [(c, k, "user" if k or c == 3 else "system", f"t{k} " + "word " * (n - 1)) for c, own in sizes.items() for k, n in enumerate(own)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.window): ([int(k) for k in re.findall(r"\bt(\d+)", r.formatted)], r.n_repeated, r.n_tokens) for r in windows.collect()}
    assert got == {
        (1, 0): ([0, 1, 2, 3], 0, 1982),
        (2, 0): ([0, 1, 2, 3], 0, 1842), (2, 1): ([0, 3, 4, 5, 6], 2, 775),
        (2, 2): ([0, 5, 6, 7], 3, 1972), (2, 3): ([0, 8, 9], 1, 2014),
        (3, 0): ([0], 0, 3003), (3, 1): ([1], 0, 7)}


def test_tokens_of_scripts_without_spaces(spark):
    # Made-up turns: nothing but letters, which no space separates.
    turns = [(1, k, "user", text * 300) for k, text in enumerate(["天地玄黃", "ひらカナ", "กขคง", "abcdefghijkl"] * 3)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = windows.orderBy("window").collect()
    # Four turns in twelve have one token for twelve letters: 303 tokens, the others 1203.
    assert max(r.n_tokens for r in rows) <= 2048 and len(rows) == 9


def plain_hits(text, items, window=10):
    def words(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        n = min(window, len(parts))
        for a in range(len(parts) - n + 1 if n else 0):
            for b in range(len(own) - n + 1):
                if own[b:b + n] == parts[a:a + n]:
                    hit.update(range(b, b + n))
                    found.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_benchmark_passages(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["a", "B", "c3", "é", "d-e"]

    def text(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    items = [(1, text(14)), (2, text(30)), (None, text(12)), (30, text(5)), (4, None), (5, ""), (2, text(11))]
    texts = [None, "", "?!", *(text(draw.randint(1, 40)) + " " + (draw.choice(items)[1] or "") + " " + text(3) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (contamination.BLOCK_BYTES, 40):  # all at once, and in several blocks
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.scan(docs, benchmark).collect()}
        assert got == {k: plain_hits(t, items) for k, t in enumerate(texts)}
        clean = {k for k, t in enumerate(texts) if not plain_hits(t, items)[1]}
        left = contamination.drop_contaminated(docs.withColumn("found", F.lit("x")), benchmark)
        assert left.columns == ["doc_id", "text", "found"] and {r.doc_id for r in left.collect()} == clean
    assert contamination.scan(docs, benchmark.limit(0)).where("n_hit = 0").count() == len(texts)
    assert contamination.scan(docs.limit(0), benchmark).count() == 0


def test_language_model(docs, spark, monkeypatch):
    draw = random.Random(6)
    parts = {"en": ["th", "er", "ing", "on"], "de": ["sch", "ung", "ei", "ver"]}
    rows = [(k, " ".join("".join(draw.choices(parts[g], k=draw.randint(1, 3))) for _ in range(60)), g)
            for k in range(300) for g in [draw.choice(["en", "de"])]]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learn = F.col("doc_id") % 5 != 0
    results = []
    # One task; many, with nodes across their edges; and most words joined instead of sent along.
    for words, common in ((language_model.TASK_WORDS, language_model.COMMON_WORDS), (7, 1000), (7, 20)):
        monkeypatch.setattr(language_model, "TASK_WORDS", words)
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        results.append({r.doc_id: r for r in language_model.score_documents(made, learn).collect()})
    one, many, joined = results
    counts = Counter(w for k, text, _ in rows if k % 5 for w in [*text.split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    for k, text, _ in rows:
        own = [*text.split(), ""]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        for row in (one[k], many[k], joined[k]):
            assert (row.n_tokens, row.n_known, row.train_tokens) == (61, sum(w in counts for w in own), total)
            assert abs(row.base_score - base) < 1e-6 and row.score < 0
        assert abs(one[k].score - many[k].score) < 1e-6 and abs(one[k].score - joined[k].score) < 1e-6
    held_out = [r for k, r in one.items() if k % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_documents(docs, F.lit(True)).count() == len(ROWS)
    # A made-up word so long that its probability is no floating-point number.
    endless = spark.createDataFrame([(1, "qxz" * 3000 + " a", "en"), (2, "a b", "en")], "doc_id long, text string, lang string")
    assert all(np.isfinite(r.score) for r in language_model.score_documents(endless, F.col("doc_id") == 2).collect())
    assert all(r.score < 0 for r in language_model.score_documents(docs, F.lit(False)).collect())
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_word_probabilities_add_up():
    words = sorted(w + b" " for w in (b"", b"the", b"then", b"than", b"a", b"\x00x"))
    counts = np.array([[k + 1, k + 1, 0] for k in range(len(words))])
    codes = Counter()
    for word, (n, *_) in zip(words, counts.tolist()):
        padded = b"  " + word
        for k in range(2, len(padded)):
            codes[int.from_bytes(padded[k - 2:k + 1])] += n
    short = language_model.ShortContexts(np.array(list(codes)), np.array(list(codes.values())))
    every = sorted({*words, *(w[:-1] + bytes([b]) + b" " for w in words for b in range(33, 256))})
    table = np.array([counts[words.index(w)] if w in words else [0, 0, 0] for w in every])
    logs = language_model.Beginnings(every, table, {}).scores(short)
    assert np.isfinite(logs).all() and (logs < 0).all() and ((10 ** logs).sum(axis=0) <= 1 + 1e-9).all()


def labelled(spark, make):
    draw = random.Random(8)
    rows = [(k, make(draw, k % 2), "en") for k in range(240)]
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", "en"), (-3, LONG, "en"), (0, rows[0][1], "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([*((k, k % 2) for k in range(240)), (-1, None), (-9, 1)], "doc_id long, label int")
    return docs, labels, F.col("doc_id") % 4 != 0


def accuracy(rows):
    return np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in rows if r.doc_id > 0 and r.doc_id % 4 == 0 or r.doc_id % 4 == 3])


def test_toxicity(spark):
    def make(draw, bad):
        words = ["".join(draw.choices("aeioubdglmnr", k=5)) for _ in range(80)]
        if bad:  # a made-up insult with changing endings
            words[draw.randrange(80)] = "zorpel" + draw.choice(["", "s", "ing", "ed,"])
        return " ".join(words)

    docs, labels, learn = labelled(spark, make)
    rows = toxicity.score_toxicity(docs, labels, learn).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows) > 0.95
    left = toxicity.drop_toxic(docs.withColumn("score", F.lit("x")), labels, learn)
    assert left.columns == [*docs.columns, "score"] and 110 <= left.count() <= 130
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0), learn).collect()} == {0.5}


def test_toxicity_reads_whole_words():
    """Made-up compounds: the end of a long word counts, also without spaces between characters."""
    ends = [toxicity.word_pieces(f"Donaudampfschiff{end} a".encode()) for end in ("fahrt", "vogel")]
    assert ends[0] != ends[1] and b"fahrt" in ends[0] and b"vogel" in ends[1]
    text = "天地玄黃宇宙洪荒"
    pieces = toxicity.word_pieces(text.encode())
    assert pieces[0] == text.encode() and [p.decode() for p in pieces[1:]] == [text[k:k + 4] for k in range(1, 7)]
    assert toxicity.word_pieces(None) == [] and toxicity.word_pieces(b"short words") == [b"short", b"words"]


def test_toxicity_thresholds_use_all_labels(spark):
    # Made-up texts.  Few of the 20 documents learned from are in the rare language.
    rows = [(k, "zorpel" if k % 2 else "gentle", "xx" if k % 10 < 2 else "en") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    learn = F.col("doc_id") >= 60
    model = toxicity.fit(docs, labels, learn, per_class=10)
    assert set(model.thresholds) == {"", "en", "xx"}
    counts = toxicity.count_scores(docs, labels.where(learn), model)
    assert {lang: count.sum(axis=1).tolist() for lang, count in counts.items()} == {"en": [216, 216], "xx": [54, 54]}


def test_quality(spark):
    def make(draw, good):
        words = ["".join(draw.choices("aeioubdglmnr", k=draw.randint(2, 9))) for _ in range(draw.randint(20, 90))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    docs, labels, learn = labelled(spark, make)
    rows = quality.score_quality(docs, labels, learn).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows) > 0.95
    assert {r.score for r in quality.score_quality(docs, labels.limit(0), learn).collect()} == {0.5}
