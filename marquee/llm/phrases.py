"""Mines word phrases that belong together, from the counts of a suffix tree.

The tree of all phrases is never built in one place.  Vertical partitioning (as in the
ERA algorithm) cuts it into subtrees by word prefixes: one word if it is rare enough for a
task's budget, otherwise as many words as it takes to include a rarer one.  The prefixes are
grouped into tasks.  Each task gets the suffixes that begin with its prefixes, cut off at
the longest phrase wanted, and builds its subtrees from them in sorted order.  A phrase's
count is the sum of the leaves below it.

Suffixes are kept short and few.  Frequent words are written as single characters, and a
suffix ends where no frequent phrase can go on: at a rare word, or at two or three words
that a table of hashed counts proves to be rare together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

#: Frequent words with a character of their own, over all languages.
LISTED_WORDS = 1 << 18
#: Longer words never get one.
LISTED_BYTES = 64
#: Suffixes or words that a task counts before it passes the counts on.
HELD = 1 << 18
#: Texts whose suffixes are listed together.
TOGETHER = 500
#: A task's budget for the suffixes of one prefix, as a part of its even share.
SHARE = 0.25
#: Hashed counts: one for so many words of text, up to a limit that fits any task.
WORDS_PER_COUNT, MOST_COUNTS = 16, 1 << 28
#: Hashed counts that are added up together.
CHUNK = 1 << 16

# Ends every piece of text; it can't occur in UTF-8.
CUT = b"\xff"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS, bytes(range(97, 123)) + CUT * len(SEPARATORS))
# In coded text a listed word is one character from FIRST on.  Other words are spelled: each byte
# is a character from SPELL on, and CLOSE ends the word.
BREAK, CLOSE, SPELL, FIRST = "\n", "\x01", 0x100, 0x200
CODED_WORD = re.compile(f"[{chr(SPELL)}-{chr(SPELL + 255)}]*[^{BREAK}]")


def split_pieces(text: bytes | None) -> list[bytes]:
    """Words of a text in lower case, with CUT wherever a piece ends."""
    return (text or b"").translate(FOLD).replace(CUT, b" " + CUT + b" ").split()


class Codes(dict):
    """Characters for one language's words.  Without ``spell``, others break the text."""

    def __init__(self, words: list[bytes], spell: bool) -> None:
        super().__init__({word: self.character(at) for at, word in enumerate(words)})
        self[CUT], self.spell = BREAK, spell

    @staticmethod
    def character(at: int) -> str:
        at += FIRST
        return chr(at if at < 0xD800 else at + 0x800)  # the code points between are no characters

    def __missing__(self, word: bytes) -> str:
        return "".join(chr(SPELL + byte) for byte in word) + CLOSE if self.spell else BREAK


class Vocabulary:
    """The listed words of all languages, the most frequent first."""

    def __init__(self, words: dict[str, list[bytes]], spell: bool) -> None:
        self.words, self.spell = words, spell

    @lru_cache(1000)
    def codes(self, lang: str) -> Codes:
        return Codes(self.words.get(lang, []), self.spell)

    @lru_cache(1000)
    def names(self, lang: str) -> dict[str, bytes]:
        return {code: word for word, code in self.codes(lang).items() if word != CUT}

    def decode(self, lang: str, phrase: str) -> str:
        names = self.names(lang)
        words = [names[code] if code in names else bytes(ord(c) - SPELL for c in code[:-1]) for code in CODED_WORD.findall(phrase)]
        return b" ".join(words).decode()


def combined(batches: Iterator[pa.RecordBatch], items: Callable[[str, list], Iterable]) -> Iterator[pa.RecordBatch]:
    """Count the items that a language's texts have, and pass the sums on whenever there
    are many."""
    sums: dict[str, Counter] = defaultdict(Counter)

    def passed() -> Iterator[pa.RecordBatch]:
        for lang, own in sums.items():
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own.keys()), pa.array(own.values(), pa.int64())],
                    names=["lang", "key", "n"])
        sums.clear()

    for lang, texts in by_language(batches):
        sums[lang].update(items(lang, texts))
        if sum(map(len, sums.values())) > HELD:
            yield from passed()
    yield from passed()


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list]]:
    for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
        rows = sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), key=itemgetter(0))
        for lang, group in groupby(rows, itemgetter(0)):
            yield lang, [text for _, text in group]


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, key and n.  CUT is counted too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from combined(batches, lambda lang, texts: chain.from_iterable(map(split_pieces, texts)))

    return texts.mapInArrow(count, "lang string, key binary, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def listed_words(words: DataFrame, limit: int) -> Vocabulary:
    """The most frequent words, ``limit`` at most: all whose count is, to within a tenth, above
    some bound.  If any word of the table is left out, such words are spelled."""
    size = F.floor(F.log2("n") * 8)
    short = F.octet_length("key") <= LISTED_BYTES
    taken, least, whole = 0, None, words.where(~short).isEmpty()
    for row in words.where(short).groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > limit:
            whole = False
            break
        least = row["size"]
    listed: dict[str, list[bytes]] = defaultdict(list)
    if least is not None:
        for row in words.where(short & (size >= least)).orderBy(F.desc("n"), "key").toArrow().to_pylist():
            listed[row["lang"]].append(row["key"])
    return Vocabulary(dict(listed), not whole)


def hashed_places(text: str, lang: str, counts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of a coded text without spelled words, the hashed places of the two
    and the three words from there on, and how many words its piece still has, up to three."""
    words = np.frombuffer(f"{text}{BREAK}{BREAK}".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    one, two, three = (words[at:len(words) - 2 + at] for at in range(3))
    left = np.where(one == ord(BREAK), 0, np.where(two == ord(BREAK), 1, np.where(three == ord(BREAK), 2, 3)))
    both = ((one + np.uint64(crc32(lang.encode()) << 21)) * np.uint64(0x9E3779B97F4A7C15)) ^ two
    pairs = both * np.uint64(0xD6E8FEB86659FD93)
    triples = (pairs ^ three) * np.uint64(0x9E3779B97F4A7C15)
    return *((h >> np.uint64(24)) % np.uint64(counts) for h in (pairs, triples)), left


def frequent_places(coded: DataFrame, counts: int, least: int) -> np.ndarray:
    """Hashed places at which two or three words may come ``least`` times: packed bits.

    A place adds up all word groups that fall there, so none is missed."""
    kind = np.min_scalar_type(2 * least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(counts, dtype=kind)
        for lang, texts in by_language(batches):
            pairs, triples, left = hashed_places(BREAK.join(texts), lang, counts)
            place, times = np.unique(np.concatenate([pairs[left > 1], triples[left > 2]]), return_counts=True)
            sums[place] = np.minimum(sums[place] + np.minimum(times, least), least)
        for chunk, own in enumerate(sums.reshape(-1, min(CHUNK, counts))):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([own.tobytes()])], names=["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for batch in batches)
        for chunk, group in groupby(rows, itemgetter(0)):
            total = np.zeros(min(CHUNK, counts), dtype=kind)
            for _, own in group:
                total = np.minimum(total + np.frombuffer(own, dtype=kind), least).astype(kind)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(total >= least).tobytes()])],
                                             names=["chunk", "bits"])

    chunks = coded.mapInArrow(count, "chunk int, sums binary").repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        add, "chunk int, bits binary")
    size = min(CHUNK, counts) // 8
    bits = np.zeros(counts // 8, dtype=np.uint8)
    for row in chunks.collect():
        bits[row["chunk"] * size:(row["chunk"] + 1) * size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def suffixes(texts: list[str], lang: str, longest: int, frequent: np.ndarray | None) -> Iterator[str]:
    """From each word on, up to ``longest`` words of its piece, as far as they may be frequent
    together.  Single words are left out.  Without ``frequent``, words may be spelled."""
    if frequent is None:
        for piece in BREAK.join(texts).split(BREAK):
            words = CODED_WORD.findall(piece)
            for at in range(len(words) - 1):
                yield "".join(words[at:at + longest])
        return
    text = BREAK.join(texts)
    *places, left = hashed_places(text, lang, 8 * len(frequent))
    pairs, triples = (((frequent[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)))) & 1).astype(bool) & (left > more)
                      for more, place in enumerate(places, 1))
    goes_on, size = pairs, 1 + pairs
    for ahead in range(longest - 2):
        goes_on = goes_on & np.append(triples[ahead:] & np.append(pairs[ahead + 1:], False), np.zeros(ahead, dtype=bool))
        size = size + goes_on
    at = np.flatnonzero(pairs)
    for first, end in zip(at.tolist(), (at + size[at]).tolist()):
        yield text[first:end]


def prefix_end(suffix: str, hot: set[str]) -> int:
    """Where a suffix's prefix ends: after its first word that isn't ``hot``, if any."""
    end = 0
    for word in CODED_WORD.findall(suffix):
        end += len(word)
        if word not in hot:
            break
    return end


def grow_subtrees(rows: Iterator[tuple[str, str, int]], least: int, hot: dict[str, set[str]]) -> Iterator[tuple[str, str, int, int]]:
    """Frequent phrases from sorted suffixes with their counts.  A phrase of ``hot`` words only
    is given with any count, as other tasks may have more of it.

    ``path`` is the branch from the root to the last suffix: for each of its words, the end of
    the prefix and the sum of the leaves met below it.  A node is done when the next
    suffix leaves its branch."""
    path: list[list[int]] = []
    lang, last = None, ""

    def close(depth: int) -> Iterator[tuple[str, str, int, int]]:
        while len(path) > depth:
            end, total = path.pop()
            if path:
                path[-1][1] += total
                if total >= least or hot[lang].issuperset(CODED_WORD.findall(last[:end])):
                    yield lang, last[:end], len(path) + 1, total

    for own, suffix, n in rows:
        shared = 0
        if own == lang:
            while shared < len(path) and suffix.startswith(last[:path[shared][0]]):
                shared += 1
        yield from close(shared)
        end = path[-1][0] if path else 0
        for word in CODED_WORD.findall(suffix, end):
            end += len(word)
            path.append([end, 0])
        lang, last = own, suffix
        path[-1][1] += n
    yield from close(0)


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, listed: int = LISTED_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns them as lang, phrase (its words joined by spaces), words and n; and the number of all
    word occurrences as lang and total."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = count_words(texts).where(F.col("key") != F.lit(CUT))
    counted = counted.rollup("lang", "key").agg(F.sum("n").alias("n"), (F.grouping_id() == 1).alias("whole")).where(
        F.col("lang").isNotNull() & (F.col("whole") | (F.col("n") >= least))).checkpoint()
    totals = counted.where("whole").select("lang", F.col("n").alias("total"))
    words = counted.where("not whole").select("lang", "key", "n")
    vocabulary = spark.sparkContext.broadcast(listed_words(words, listed))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            coded = ["".join(map(vocabulary.value.codes(lang).__getitem__, split_pieces(text.as_py())))
                     for lang, text in zip(langs, batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(coded, pa.string())], names=["lang", "coded"])

    coded = texts.mapInArrow(encode, "lang string, coded string").checkpoint()
    everything = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    counts = min(MOST_COUNTS, 1 << max(3, (everything // WORDS_PER_COUNT).bit_length()))
    frequent = spark.sparkContext.broadcast(None if vocabulary.value.spell else frequent_places(coded, counts, least))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot: dict[str, set[str]] = defaultdict(set)  # fewer than tasks / SHARE words
    for row in words.where(F.col("n") > SHARE * everything / tasks).collect():
        hot[row["lang"]].add(vocabulary.value.codes(row["lang"])[bytes(row["key"])])
    hot_words = spark.sparkContext.broadcast(hot)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in combined(batches, lambda lang, texts: suffixes(texts, lang, longest, frequent.value)):
            own = hot_words.value[batch.column(0)[0].as_py()]
            prefixes = [suffix[:prefix_end(suffix, own)] for suffix in batch.column(1).to_pylist()]
            yield batch.append_column("prefix", pa.array(prefixes, pa.string()))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        found = [(lang, vocabulary.value.decode(lang, phrase), length, n)
                 for lang, phrase, length, n in grow_subtrees(rows, least, hot_words.value)]
        langs, phrases, lengths, n = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()),
                                          pa.array(n, pa.int64())], names=["lang", "phrase", "words", "n"])

    schema = "lang string, phrase string, words int, n long"
    phrases = (coded.mapInArrow(cut, "lang string, suffix string, n long, prefix string")
               .repartition(tasks, "lang", "prefix").select("lang", "suffix", "n").sortWithinPartitions("lang", "suffix")
               .mapInArrow(grow, schema).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    single = words.select("lang", F.col("key").cast("string").alias("phrase"), F.lit(1).alias("words"), "n")
    return phrases.unionAll(single).checkpoint(), totals


def part(phrase: str, first: int | Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, listed: int = LISTED_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words come together more often than by chance.

    ``docs`` has text and lang; null texts count as empty and null languages as ``und``.
    Letters A-Z are lower-cased, and no phrase runs across a line or one of ``.,;:!?``.  A phrase
    of 2 to ``longest`` words qualifies with ``least`` occurrences, overlaps included.  Cut in two
    parts that occur l and r times, it scores 1000 a n / (l r), rounded down, for a occurrences
    and n words in all; the weakest cut counts, the first of equal ones.  A phrase that never
    occurs outside a longer one is left out.  Returns lang, rank, phrase, a, l, r, n and score,
    ordered by score and a (both descending) and phrase.  ``listed`` changes the speed only."""
    phrases, totals = count_phrases(docs, least, longest, listed)
    long = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    counts = phrases.select("lang", "phrase", "n")

    # A phrase inside a longer one is also inside one that has a single word more.
    inner = long.where("words > 2").select("lang", "a", F.explode(F.array(
        part("phrase", 1, F.col("words") - 1), part("phrase", 2, F.col("words") - 1))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = long.join(around, ["lang", "phrase"], "left").where("around is null or around < a").drop("around")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"head": part("phrase", 1, F.col("k")), "tail": part("phrase", F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"phrase": side, "n": name}), ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    scored = cuts.join(totals.withColumnRenamed("total", "n"), "lang").withColumns(
        {"above": (exact["a"] * 1000).cast("decimal(19,0)") * exact["n"], "below": exact["l"] * exact["r"]})
    scored = scored.withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
