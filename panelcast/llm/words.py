"""What the corpus operators take as words and shingles.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A shingle is five consecutive words; a text
with fewer words is one shingle as a whole, and one without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words in order as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARACTERS))
    return F.filter(F.split(trimmed, SPACE), lambda w: w != "")


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes.

    ASCII capitals count as small letters. Both ``bytes`` methods used here
    know ASCII only, which is just what the definition of a word asks for.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(found) - SHINGLE_WORDS + 1
    mixed = hashes[:count] * _MIX
    for k in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + hashes[k : k + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))
