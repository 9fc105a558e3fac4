"""Packs tokenised documents into fixed-length training sequences.

Documents are tokenised in Arrow batches.  Only documents longer than a sequence
are cut; their full pieces are sequences of their own.  The other pieces are dealt
evenly into cells and packed there by the sum-of-squares rule: a piece goes where
the squared counts of open sequences per remaining gap become smallest.  That
keeps the gaps varied, so later pieces find one that fits.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
#: Pieces packed by one task: enough that the few sequences a cell leaves partly
#: open don't count, few enough for any executor.
CELL_PIECES = 1 << 14
#: Bytes of text behind the pieces of one task, which carry about as many bytes of ids.
CELL_BYTES = 1 << 24
#: Bytes that a Python worker spends on remembering the ids of words.
MEMO_BYTES = 240 << 20
#: What a remembered word takes besides its own bytes: its ids, two objects and their place
#: in a table.
WORD_COST = 180
#: Documents tokenised together: bounds a task's memory.
TOGETHER = 1000
SEPARATOR = "<|endoftext|>"


def word_parts(word: bytes) -> tuple[bytes, ...]:
    """Parts of a word that the tokenizer encodes alike by themselves, so that fewer
    different ones are left: it ignores case and keeps letters apart from marks."""
    if b"<|" in word:  # may hold a special token, whose case counts
        return (word,)
    form = word.lower() if word.isascii() else word
    if form[-1:] in (b".", b","):
        last = unicodedata.normalize("NFC", form.decode()[-2:-1]).lower()
        if last[-1:].isalpha():  # and not an accent of its own, which would join the mark
            return form[:-1], form[-1:]
    return (form,)


class WordTokens:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, so the ids of a text
    are those of its words in order.  Distinct words are encoded once and remembered; when
    they take too much, those that didn't come again lately are forgotten."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.separator_id = self.tokenizer.token_to_id(SEPARATOR)
        self.memo: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        words = [(text or b"").split() for text in texts]
        self._learn(set(chain.from_iterable(words)))
        return [b"".join(map(self.memo.__getitem__, ws)) for ws in words]

    def _learn(self, words: set[bytes]) -> None:
        if self.size > MEMO_BYTES // 2:
            self.memo, self.older, self.size = {}, self.memo, 0
        before = len(self.memo)
        if self.older:
            self.memo.update((word, self.older[word]) for word in words if word not in self.memo and word in self.older)
        parts = {word: word_parts(word) for word in words if word not in self.memo}
        new = {part for own in parts.values() for part in own if part not in self.memo}
        # A special token between words marks where the ids of each one end.
        plain = [word for word in new if b"<|" not in word and b"|>" not in word]
        for at in range(0, len(plain), 256):
            group = plain[at:at + 256]
            joined = SEPARATOR.join(word.decode() for word in group)
            ids = np.array(self._ids(joined), dtype="<u4")
            ends = (4 * np.append(np.flatnonzero(ids == self.separator_id), len(ids))).tolist()
            start, ids = 0, ids.tobytes()
            for word, end in zip(group, ends, strict=True):
                self.memo[word] = ids[start:end]
                start = end + 4
        for word in new.difference(plain):
            self.memo[word] = np.array(self._ids(word.decode()), dtype="<u4").tobytes()
        for word, (form, *marks) in parts.items():
            if marks:
                self.memo[word] = self.memo[form] + self.memo[marks[0]]
            elif form is not word:
                self.memo[word] = self.memo[form]
        learned = len(self.memo) - before
        self.size += learned * (WORD_COST + sum(map(len, parts)) // max(1, len(parts)))

    def _ids(self, text: str) -> list[int]:
        # The batch call leaves out the places of tokens in the text, which aren't needed.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One for all tasks of a Python worker, which then know each other's words."""
    return WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with the id 1, and cut those over ``length``.

    Returns doc_id, piece, start, length and ids_crc32, with the ids themselves
    as little-endian binary if ``with_ids``.  Null texts count as empty and give
    one piece that holds the end id alone."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    end = np.array([END_ID], dtype="<u4").tobytes()
    step = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json.value)
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, tokens.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:5]), pa.array(columns[5], pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    pieces = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


def sum_of_squares_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken in the order given.

    ``gaps[g]`` counts the open bins with g free places.  An item of size s that
    goes from gap g to g - s changes the sum of squares by
    2 (gaps[g - s] - gaps[g]) + 2; an empty bin counts as gap ``capacity``, and
    full bins leave the sum."""
    gaps = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for at, size in enumerate(lengths.tolist()):
        change = 2.0 * (gaps[:capacity - size + 1] - gaps[size:]) + 2
        change[0] = 1 - 2 * gaps[size]
        change[gaps[size:] == 0] = np.inf
        change[-1] = 2 * gaps[capacity - size] + 1 if size < capacity else 0
        left = int(change.argmin())
        gap = left + size
        if gap == capacity:
            chosen, opened = opened, opened + 1
        else:
            chosen = open_bins[gap].pop()
            gaps[gap] -= 1
        bins[at], offsets[at] = chosen, capacity - gap
        if left:
            gaps[left] += 1
            open_bins[left].append(chosen)
    return bins, offsets


def pack(pieces: DataFrame, cells: int, length: int = 4096) -> DataFrame:
    """Add sequence_id and offset to token pieces of at most ``length`` ids.

    The pieces are dealt into ``cells``, each packed by one task.  Longest pieces go
    first; short ones then fill gaps."""

    def place(key: tuple, group: pa.Table) -> pa.Table:
        # The ids stay where they are: only the places follow the packing order.
        order = pc.sort_indices(group.select(["length", "doc_id", "piece"]), sort_keys=[
            ("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]).to_numpy()
        places = np.empty((2, len(order)), dtype=np.int64)
        places[:, order] = sum_of_squares_pack(group["length"].to_numpy()[order], length)
        return (group.drop_columns(["cell"]).append_column("sequence_id", pa.array((key[0].as_py() << 32) + places[0]))
                .append_column("offset", pa.array(places[1])))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)))
            .groupBy("cell").applyInArrow(place, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096,
                   with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` token ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, with the ids if ``with_ids``.  Repeated rows are
    packed once each.  An empty table gives an empty result."""
    n_docs, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    cells = max(1, round(n_docs / CELL_PIECES), round(n_bytes / CELL_BYTES))
    return pack(token_pieces(docs, tokenizer_path, length, with_ids), cells, length)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: sequence_id and its ids in order, from pieces that
    carry their ids.  A group is one sequence, so its size is bounded."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr(
                "aggregate(parts, cast('' as binary), (ids, part) -> concat(ids, part.ids))").alias("ids")))
