"""Scores documents with prediction by partial matching over the bytes of words.

The model predicts each byte of a word, and the space that ends it, from the bytes
before it.  The longest context is the word's beginning in one language, then its
beginning in any, then the last two bytes, one and none.  A byte that never followed a
context costs an escape to the next one, which leaves out all that the longer one could
have predicted.  Escapes are estimated by the different bytes seen in a context
(method D).  A text's language isn't given: its probability is the average over all.
The model also adapts: a share of each prediction goes to the words already seen in the
same text.

Apart from that share, a word's cost depends on the word alone and is computed once for
each distinct word.  The trie of word beginnings is never built in one place: in a
sorted vocabulary every node is a run of rows.  Only the short contexts (2^24 triples of
bytes at most) and the nodes that cross a partition's edge are gathered.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import split_words
from marquee.session import checkpoint_root

#: Closes every word and stands for the white space after it.  The end of a text is a
#: word without letters.
CLOSE = b" "
#: Letters of a word's beginning that serve as context.
DEPTH = 16
#: Languages with contexts of their own; the rarer ones share the last.
LANGUAGES = 6
#: The share of a prediction that goes to the words already seen in the text.
ADAPTIVE = 0.1
#: log10 of the share that is left for the word itself.
OWN = log10(1 - ADAPTIVE)
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 300_000
#: Words of the sorted vocabulary that a task scores together.
TASK_WORDS = 50_000
#: The most frequent words, whose scores every task gets; the others are joined.
COMMON_WORDS = 200_000

#: For each beginning and next letter, the counts over all texts and by language.
Edges = dict[bytes, dict[int, np.ndarray]]


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Every distinct token of ``docs.text`` with its counts in the learned documents:
    over all of them, then by language."""
    learned = F.coalesce(learn, F.lit(False))
    language = F.coalesce("lang", F.lit(""))
    names = [row[0] for row in docs.where(learned).groupBy(language.alias("name")).count()
             .orderBy(F.desc("count"), "name").limit(LANGUAGES - 1).collect()]
    part = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), language), F.lit(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for part, own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word + CLOSE for word in own], pa.binary()), pa.array([part] * len(own), pa.int32()),
                     pa.array(own.values(), pa.int64())], names=["word", "part", "n"])
            counts.clear()

        for batch in batches:
            for text, part in zip(batch.column(0), batch.column(1).to_pylist()):
                words = [*split_words(text.as_py()), b""]
                if part < 0:  # to be scored only
                    words = dict.fromkeys(words, 0)
                counts[part].update(words)
                if sum(map(len, counts.values())) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    texts = docs.select(F.col("text").cast("binary"), F.when(learned, part).otherwise(-1).cast("int").alias("part"))
    return texts.mapInArrow(count, "word binary, part int, n long").groupBy("word").agg(F.array(
        F.sum("n"), *[F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)) for k in range(LANGUAGES)]).alias("n"))


def byte_triples(vocabulary: DataFrame) -> DataFrame:
    """How often each byte followed each two bytes, as code (first * 65536 + second * 256 + third) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [CLOSE * 2 + word for word in batch.column(0).to_pylist()]
            if not words:
                continue
            letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
            lengths = np.array(list(map(len, words)), dtype=np.int64)
            starts = np.cumsum(lengths) - lengths
            inside = np.ones(len(letters), dtype=bool)
            inside[starts] = inside[starts + 1] = False
            at = np.flatnonzero(inside)
            codes, places = np.unique((letters[at - 2] << 16) | (letters[at - 1] << 8) | letters[at], return_inverse=True)
            n = np.bincount(places, weights=np.repeat(batch.column(1).to_numpy(), lengths - 2)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["code", "n"])

    return (vocabulary.select("word", F.col("n")[0].alias("n")).where("n > 0").mapInArrow(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


class ShortContexts:
    """Contexts of two bytes, one and none, with escapes and exclusion."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], counts[order]
        self.shorter: dict[bytes, Counter] = defaultdict(Counter)
        for code, n in zip(self.codes.tolist(), self.counts.tolist()):
            self.shorter[bytes([code >> 8 & 255])][code & 255] += n
            self.shorter[b""][code & 255] += n
        self.two = lru_cache(1 << 14)(self._two)
        self.usual = lru_cache(1 << 18)(self._cost)

    def _two(self, context: bytes) -> dict[int, int]:
        first = int.from_bytes(context) << 8
        low, high = np.searchsorted(self.codes, [first, first + 256])
        return dict(zip((self.codes[low:high] & 255).tolist(), self.counts[low:high].tolist()))

    def _cost(self, context: bytes, letter: int, excluded: frozenset[int] = frozenset()) -> float:
        """log10 probability of a letter that no longer context predicted."""
        log = 0.0
        for seen in (self.two(context), self.shorter.get(context[1:], {}), self.shorter.get(b"", {})):
            left = {k: n for k, n in seen.items() if k not in excluded} if excluded else seen
            if left:
                total = 2 * sum(left.values())
                if letter in left:
                    return log + log10((2 * left[letter] - 1) / total)
                log += log10(len(left) / total)
                excluded = excluded | left.keys()
        return log - log10(256 - len(excluded))

    def rest(self, word: bytes, at: int, excluded: frozenset[int]) -> float:
        """log10 probability of a word's bytes from ``at`` on."""
        padded = CLOSE * 2 + word
        first = self._cost if excluded else self.usual
        return first(padded[at:at + 2], word[at], *([excluded] if excluded else [])) + sum(
            self.usual(padded[k:k + 2], word[k]) for k in range(at + 1, len(word)))


@dataclass
class Level:
    """The nodes of one length of beginning: runs of rows in the sorted words.

    The first column of each table is for all texts, the others for the languages."""

    node: np.ndarray  # of each word
    totals: np.ndarray  # how often each node was met
    kinds: np.ndarray  # different letters that followed it
    covered: np.ndarray  # how often one followed, in any text, that is known in the language
    next_count: np.ndarray  # of each word's next letter


class Beginnings:
    """The trie of word beginnings over some sorted words, with what is known of the
    nodes that go on in other partitions."""

    def __init__(self, words: list[bytes], counts: np.ndarray, edges: Edges) -> None:
        self.words, self.counts, self.edges = words, counts, edges
        self.lengths = np.array(list(map(len, words)))
        self.letters = np.array(words, dtype=f"S{DEPTH}").view(np.uint8).reshape(-1, DEPTH)
        self.first = [np.arange(len(words)) == 0]
        for level in range(DEPTH):
            self.first.append(self.first[-1] | np.concatenate(
                [[False], self.letters[1:, level] != self.letters[:-1, level]]))
        self.starts = [np.flatnonzero(first) for first in self.first]

    def following(self, level: int, row: int) -> dict[int, np.ndarray]:
        """Counts of the letters after the first ``level`` ones of a word."""
        known = self.edges.get(self.words[row][:level])
        if known is not None:
            return known
        starts, below = self.starts[level], self.starts[level + 1]
        place = int(np.searchsorted(starts, row, side="right"))
        low, high = int(starts[place - 1]), int(starts[place]) if place < len(starts) else len(self.words)
        below = below[np.searchsorted(below, low):np.searchsorted(below, high)] - low
        return dict(zip(self.letters[low + below, level].tolist(), np.add.reduceat(self.counts[low:high], below, axis=0)))

    def report(self) -> Iterator[tuple[bytes, int, list[int]]]:
        """Next letters and their counts at the nodes of the first and last word."""
        nodes = {self.words[row][:level]: (level, row) for row in (0, len(self.words) - 1)
                 for level in range(min(DEPTH, len(self.words[row])))}
        for beginning, (level, row) in nodes.items():
            for letter, n in self.following(level, row).items():
                yield beginning, letter, n.tolist()

    def level(self, level: int) -> Level:
        starts, below = self.starts[level], self.starts[level + 1]
        counts = np.add.reduceat(self.counts, below, axis=0)
        for child in {0, len(below) - 1}:
            known = self.edges.get(self.words[below[child]][:level])
            if known is not None and self.lengths[below[child]] > level:
                counts[child] = known[self.letters[below[child], level]]
        parents = np.searchsorted(below, starts)
        totals, kinds = np.add.reduceat(counts, parents, axis=0), np.add.reduceat(counts > 0, parents, axis=0, dtype=np.int64)
        covered = np.add.reduceat(counts[:, :1] * (counts > 0), parents, axis=0)
        for node in {0, len(starts) - 1}:
            known = self.edges.get(self.words[starts[node]][:level])
            if known is not None and self.lengths[starts[node]] >= level:
                table = np.array(list(known.values()))
                totals[node], kinds[node] = table.sum(axis=0), (table > 0).sum(axis=0)
                covered[node] = (table[:, :1] * (table > 0)).sum(axis=0)
        return Level(np.cumsum(self.first[level]) - 1, totals, kinds, covered, counts[np.cumsum(self.first[level + 1]) - 1])

    def scores(self, short: ShortContexts) -> np.ndarray:
        """log10 probability of each word in each language."""
        n_words, columns = self.counts.shape
        levels = [self.level(k) for k in range(min(DEPTH, int(self.lengths.max())))]
        rest = np.zeros(n_words)  # of the letters that no beginning predicts
        plain = np.zeros((len(levels) + 1, n_words))  # from each letter on, whatever the language
        for row in np.flatnonzero(self.lengths > DEPTH).tolist():
            if levels[-1].next_count[row, 0]:
                plain[-1, row] = short.rest(self.words[row], DEPTH, frozenset())
        with np.errstate(divide="ignore", invalid="ignore"):
            for k in range(len(levels) - 1, -1, -1):
                at, inside = levels[k], self.lengths > k
                total, n = at.totals[at.node, 0], at.next_count[:, 0]
                lost = inside & (n == 0) & ((total > 0) | (k == 0))
                node, seen = -1, frozenset()
                for row in np.flatnonzero(lost).tolist():
                    if at.node[row] != node:
                        node = at.node[row]
                        seen = frozenset(letter for letter, m in self.following(k, row).items() if m[0])
                    rest[row] = short.rest(self.words[row], k, seen)
                escape = np.where(total > 0, np.log10(at.kinds[at.node, 0] / (2 * total)), 0)
                plain[k] = np.where(inside & (n > 0), np.log10((2 * n - 1) / (2 * total)) + plain[k + 1],
                                    np.where(lost, escape + rest, 0))
            out = np.zeros((n_words, columns - 1))
            for language in range(1, columns):
                log, going = out[:, language - 1], np.ones(n_words, dtype=bool)
                for k, at in enumerate(levels):
                    total, n = at.totals[at.node, language], at.next_count[:, language]
                    going &= self.lengths > k
                    lost = going & (n == 0)
                    left = at.totals[at.node, 0] - at.covered[at.node, language]
                    kinds = at.kinds[at.node, 0] - at.kinds[at.node, language]
                    anywhere = at.next_count[:, 0]
                    other = np.where(anywhere > 0, np.log10((2 * anywhere - 1) / (2 * left)) + plain[k + 1],
                                     np.where(kinds > 0, np.log10(kinds / (2 * left)), 0) + rest)
                    escape = np.where(total > 0, np.log10(at.kinds[at.node, language] / (2 * total)), 0)
                    log[lost] += (escape + other)[lost]
                    going &= n > 0
                    log[going] += np.log10((2 * n - 1) / (2 * total))[going]
                log[going] += plain[-1, going]
        return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
    words, counts = [], [np.empty((0, LANGUAGES + 1), dtype=np.int64)]
    for batch in batches:
        words += batch.column(0).to_pylist()
        counts.append(batch.column(1).flatten().to_numpy().reshape(-1, LANGUAGES + 1))
    return words, np.concatenate(counts)


def score_words(counted: DataFrame) -> DataFrame:
    """Add each word's log10 probability in each language to ``word`` and ``n``.

    A partition of the sorted vocabulary holds distinct words only, so no frequent
    word or document makes one large."""
    spark = counted.sparkSession
    counted = counted.checkpoint()
    parts = counted.count() // TASK_WORDS + 1
    counted = counted.repartitionByRange(parts, "word").sortWithinPartitions("word").checkpoint()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _gathered(batches)
        if words:
            beginnings, letters, n = zip(*Beginnings(words, counts, {}).report())
            yield pa.RecordBatch.from_arrays(
                [pa.array(beginnings, pa.binary()), pa.array(letters, pa.int32()), pa.array(n, pa.list_(pa.int64()))],
                names=["beginning", "letter", "n"])

    edges: Edges = defaultdict(dict)
    for row in counted.mapInArrow(report, "beginning binary, letter int, n array<long>").groupBy("beginning", "letter").agg(
            F.array(*[F.sum(F.col("n")[k]) for k in range(LANGUAGES + 1)]).alias("n")).collect():
        edges[bytes(row["beginning"])][row["letter"]] = np.array(row["n"])
    triples = byte_triples(counted).toPandas()
    shared = spark.sparkContext.broadcast(
        (dict(edges), triples["code"].to_numpy(dtype=np.int64), triples["n"].to_numpy(dtype=np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _gathered(batches)
        if words:
            known, codes, n = shared.value
            logs = Beginnings(words, counts, known).scores(ShortContexts(codes, n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(counts[:, 0]), pa.array(list(logs), pa.list_(pa.float64()))],
                names=["word", "n", "logs"])

    return counted.mapInArrow(score, "word binary, n long, logs array<double>")


def repeats(codes: np.ndarray) -> np.ndarray:
    """How often each value occurred before its place."""
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    out = np.empty(len(codes), dtype=np.int64)
    out[order] = np.arange(len(codes)) - np.repeat(first, np.diff(first, append=len(codes)))
    return out


def common_words(words: DataFrame) -> DataFrame:
    """The most frequent words, COMMON_WORDS at most: all whose count, to within a tenth,
    is above some limit."""
    size = F.floor(F.log2(F.col("n") + 1) * 8)
    taken, least = 0, None
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > COMMON_WORDS:
            break
        least = row["size"]
    return words.where(size >= F.lit(least))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document with a model of the documents for which ``learn`` holds.

    ``docs`` has doc_id, text and lang; the language serves learning only.  Returns
    doc_id, n_tokens (words and one end), n_known (tokens seen in learning),
    train_tokens, base_score (log10 probability by smoothed word frequencies alone) and
    score (the model's log10 probability).  Null counts as empty.  With nothing to
    learn from, every byte is equally likely.  Repeated rows are scored once each."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = score_words(count_words(docs, learn)).checkpoint()
    train_tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    spread = log10(train_tokens + kinds + 1)
    top = common_words(words).toPandas()
    common = spark.sparkContext.broadcast((
        [bytes(word)[:-1] for word in top["word"]], top["n"].to_numpy(dtype=np.int64),
        np.array([list(logs) for logs in top["logs"]]).reshape(-1, LANGUAGES)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, logs = common.value
        places = {word: at for at, word in enumerate(known, 1)}
        base = np.concatenate([[0.0], np.log10(n + 1) - spread])
        seen = np.concatenate([[0], n > 0])
        logs = np.concatenate([np.zeros((1, LANGUAGES)), logs + OWN])
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for text in batch.column("text"):
                own = [*split_words(text.as_py()), b""]
                at = np.fromiter(map(places.get, own, repeat(0)), dtype=np.int64, count=len(own))
                rare: dict[bytes, int] = {}
                codes = at.copy()
                unknown = np.flatnonzero(at == 0).tolist()
                codes[unknown] = [len(places) + 1 + rare.setdefault(own[k], len(rare)) for k in unknown]
                before = repeats(codes)
                repeated = ADAPTIVE * before / np.arange(1, len(own) + 1)
                log = logs[at]
                again = (at > 0) & (before > 0)
                log[again] = np.log10(10.0 ** log[again] + repeated[again, None])
                # A rare word's chances are joined later, so its own places in the text go along.
                shares: list[list[float]] = [[] for _ in rare]
                for k, share in zip((codes[unknown] - len(places) - 1).tolist(), repeated[unknown].tolist()):
                    shares[k].append(share)
                row += 1
                out.append((row, len(own), int(seen[at].sum()), float(base[at].sum()), log.sum(axis=0).tolist(),
                            [{"word": w + CLOSE, "repeated": own_shares} for w, own_shares in zip(rare, shares)]))
            rows, tokens, found, bases, scores, others = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(found, pa.int64()),
                 pa.array(bases, pa.float64()), pa.array(scores, pa.list_(pa.float64())),
                 pa.array(others, pa.list_(pa.struct([("word", pa.binary()), ("repeated", pa.list_(pa.float64()))])))],
                names=["row", "doc_id", "n_tokens", "n_known", "base_score", "logs", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    summed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        add, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, logs array<double>, "
             "rare array<struct<word: binary, repeated: array<double>>>").checkpoint()

    def all_places(log: Column) -> Column:
        """A rare word's log10 probability at all its places in a text."""
        def at(share: Column) -> Column:
            return F.when(share > 0, F.log10(F.pow(F.lit(10.0), log + OWN) + share)).otherwise(log + OWN)
        return F.aggregate("repeated", F.lit(0.0), lambda total, share: total + at(share))

    times = F.size("repeated")
    more = (summed.select("row", F.inline("rare")).join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more_known"),
        F.sum(times * (F.log10(F.col("n") + 1) - spread)).alias("more_base"),
        F.array(*[F.sum(all_places(F.col("logs")[k])) for k in range(LANGUAGES)]).alias("more_logs")))
    logs = F.zip_with("logs", F.coalesce("more_logs", F.array_repeat(F.lit(0.0), LANGUAGES)), lambda a, b: a + b)
    summed = summed.join(more, "row", "left").withColumn("logs", logs).withColumn("best", F.array_max("logs"))
    average = F.aggregate("logs", F.lit(0.0), lambda total, log: total + F.pow(F.lit(10.0), log - F.col("best"))) / LANGUAGES
    return summed.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("best") + F.log10(average)).alias("score"))
