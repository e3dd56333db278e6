"""Byte-level BPE: texts to token ids and back, with a segment tree for the merges.

The vocabulary file is that of the ``tokenizers`` library (a ``BPE`` model with
a ``ByteLevel`` pre-tokenizer), and the ids are the same as that library's.
A text is cut into pieces, and each piece starts as its bytes. A segment tree
holds the merge ranks of all neighbours; its root names the leftmost pair of
the lowest rank. Merging it updates the two pairs next to it, each in
logarithmic time, until no pair can be merged. So a piece of any length takes
n log n steps. Pieces repeat a lot, so their ids are remembered.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the pre-tokenizer cuts a text: English contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces remembered in each Python process, and the longest one.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40

#: Texts in a batch of the result.
BATCH = 256

#: Children of a node in the segment tree. Most pieces are short enough for the root to stand right above the leaves.
FAN = 16

PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1
NO_PAIR = 1 << 62


class Pieces(dict):
    """The ids of pieces as 32-bit numbers in bytes, worked out when first asked for."""

    def __init__(self, merge: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary: itself if it can be seen, else the next one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class Codec:
    """Encodes and decodes texts with the vocabulary in a tokenizer file's JSON text."""

    def __init__(self, source: str) -> None:
        file = json.loads(source)
        signs = _byte_signs()
        vocabulary = file["model"]["vocab"]
        self.bytes_of = {i: bytes(signs[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.start = [0] * 256
        for sign, b in signs.items():
            self.start[b] = vocabulary[sign]
        self.ranks, self.merged = {}, {}
        for rank, pair in enumerate(file["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            pair = vocabulary[a], vocabulary[b]
            self.ranks[pair], self.merged[pair] = rank << PLACE_BITS, vocabulary[a + b]
        self.known = Pieces(self.merge)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        ids = [self.start[b] for b in piece]
        n = len(ids)
        if n < 2:
            return ids
        rank, merged, before, after = self.ranks.get, self.merged, list(range(-1, n - 1)), list(range(1, n + 1))
        # A leaf is a pair's rank and, in the low bits, the place of its left token: the lowest leaf is the leftmost pair of the lowest rank.
        leaves = top = [rank(pair, NO_PAIR) + i for i, pair in enumerate(pairwise(ids))]
        levels = []
        while len(top) > FAN:
            lower, top = top, [min(top[k : k + FAN]) for k in range(0, len(top), FAN)]
            levels.append((lower, top))

        while (root := min(top)) < NO_PAIR:
            i = root & PLACE_MASK
            j = after[i]
            token = ids[i] = merged[ids[i], ids[j]]
            ids[j] = -1
            end = after[i] = after[j]
            leaves[i] = NO_PAIR
            if end < n:
                before[end] = i
                leaves[j] = NO_PAIR
                leaves[i] = rank((token, ids[end]), NO_PAIR) + i
            first = before[i]
            if first >= 0:
                leaves[first] = rank((ids[first], token), NO_PAIR) + first
            if levels:
                for place in (first, i, j):
                    for lower, upper in levels:
                        place //= FAN
                        if 0 <= place < len(upper):
                            upper[place] = min(lower[place * FAN : (place + 1) * FAN])
        return [t for t in ids if t >= 0]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it count as such."""
        parts = self.split.split(text) if self.split else [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            else:
                ids.extend(map(self.known.__getitem__, PIECES.findall(part)))
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids. Ids that are not in the vocabulary are left out; bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def _codec(source: Broadcast) -> Codec:
    """This process's codec for a broadcast vocabulary."""
    text = source.value
    key = hash(text)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(text)
    return _codecs[key]


def load(df: DataFrame, path: str) -> Broadcast:
    """Send the tokenizer file at ``path``, read on the driver, to all tasks."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text``, and any ``ids``, by the token ids of its texts; null texts count as empty."""
    docs = docs if ids == text else docs.drop(ids)
    source = load(docs, path)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                found = [codec.encode(t.as_py() or "") for t in part.column(text)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                kept = [part.column(c) for c in part.schema.names if c != text]
                yield pa.record_batch([*kept, column], [*[c for c in part.schema.names if c != text], ids])

    schema = docs.drop(text).withColumn(ids, F.array().cast("array<int>")).schema
    return docs.mapInArrow(encoded, schema)


def decode(docs: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of the token ids in column ``ids``, in place of any ``text``; null ids have an empty one."""
    docs = docs.drop(text)
    source = load(docs, path)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [codec.decode(i.values.to_numpy().tolist() if i.is_valid else ()) for i in part.column(ids)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return docs.mapInArrow(decoded, docs.withColumn(text, F.lit("")).schema)


def ids_text(ids: Column) -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
