"""Words of Arrow text columns as numpy sees them, and compact sets of them."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ragged import text_bytes

_MASK = (1 << 23) - 1
_CHUNK = 15  # bits of a place inside a bitmap of bitmap_construct_agg
_FACTOR = 1_000_003


def lower_bytes() -> np.ndarray:
    """Each byte's value with A to Z in lower case and all others unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def cut_words(texts: pa.Array, separators: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts at bytes marked in ``separators`` and write A to Z in lower case.

    ``texts`` is a large_string array without nulls.  Returns the words, the
    number of the text that each is from, and the byte at which each starts,
    counted over all texts.
    """
    raw, offsets = text_bytes(texts)
    inside = ~separators[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    data = lower_bytes()[raw[inside]]
    ends = np.append(np.flatnonzero(first[inside]), len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return words, np.searchsorted(offsets, starts, side="right") - 1, starts


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hashes of words, from which :class:`PhraseFilter` hashes phrases."""
    return np.fromiter((zlib.crc32(w.encode()) for w in words.to_pylist()), np.int64, len(words))


class PhraseFilter:
    """A set of phrases as a bitmap of fixed size (1 MB), small enough to send to every task.

    It says yes to each phrase of the set and to a few others, so it only saves
    work.  The words of a phrase are separated by single spaces.
    """

    def __init__(self, df: DataFrame, phrase: str = "phrase"):
        step = lambda h, w: (h * _FACTOR + F.crc32(w.cast("binary"))).bitwiseAND(F.lit(_MASK))
        bucket = F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), step)
        chunks = df.select(bucket.alias("bucket")).groupBy(F.shiftright("bucket", _CHUNK).alias("chunk")).agg(
            F.bitmap_construct_agg(F.col("bucket").bitwiseAND(F.lit((1 << _CHUNK) - 1))).alias("bits")
        )
        bits = np.zeros(((_MASK + 1) >> _CHUNK, (1 << _CHUNK) // 8), np.uint8)
        for row in chunks.where("chunk IS NOT NULL").collect():  # at most 256 rows of 4 KB
            bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
        self.bits = bits.reshape(-1)

    def __call__(self, *hashes: np.ndarray) -> np.ndarray:
        """Whether each phrase may be in the set; ``hashes`` has an array for each of its words."""
        at = np.zeros(len(hashes[0]), np.int64)
        for h in hashes:
            at = at * _FACTOR + h & _MASK
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
