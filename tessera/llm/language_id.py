"""Language identification by prediction by partial matching on bytes.

Each language has a tree of byte contexts of up to three bytes.  A byte that a
context has seen gets its share of the counts; for another byte the context
pays for an escape and the next shorter context decides.  The statistics are
frozen after training, so the code length of every byte seen after a context is
known beforehand and stored; most bytes of a text cost one lookup.  The
language that codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.ragged import sums, text_bytes, text_pieces

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)  # A-Z as a-z
UNKNOWN = "und"
_LEAST_TEXTS = 5
_UNSEEN_BITS = 8.0  # a byte that no text in training had costs as much as under an even distribution


def _grams(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, base: int) -> np.ndarray:
    """Number of each byte with the three before it, in a system of ``base``; 0 stands before a text."""
    gram = codes[data].astype(np.int64)
    now = gram.copy()
    for back in (1, 2, 3):
        shifted = np.zeros(len(now), np.int64)
        shifted[back:] = now[:-back] if back < len(now) else 0
        for ahead in range(back):
            at = offsets[:-1] + ahead
            shifted[at[at < offsets[1:]]] = 0
        gram += shifted * base**back
    return gram


class _Keys:
    """Sorted numbers with a hash table of their places; where two share a slot, a binary search finds the other."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.shift = np.uint64(64 - (4 * len(values)).bit_length())
        self.places = np.zeros(1 << (4 * len(values)).bit_length(), np.int32)
        self.places[self._slots(values)] = np.arange(len(values))

    def _slots(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each wanted number, and whether it is there."""
        at = self.places[self._slots(wanted)]
        there = self.values[at] == wanted
        rest = np.flatnonzero(~there)
        at[rest] = np.minimum(np.searchsorted(self.values, wanted[rest]), len(self.values) - 1)
        there[rest] = self.values[at[rest]] == wanted[rest]
        return at, there


@dataclass(frozen=True)
class _Order:
    """Contexts of one length: what the bytes seen after them cost in each language, and what an escape costs."""

    grams: _Keys  # numbers of a context with the byte after it
    bits: np.ndarray  # by gram and language, escapes included where only other languages have seen it
    contexts: _Keys  # numbers of the contexts
    escapes: np.ndarray  # by context and language


@dataclass(frozen=True)
class ContextModel:
    """All contexts seen in training, and the bits of the bytes after them for each language."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # symbol of each byte, 0 for bytes never seen
    size: int  # number of symbols
    orders: tuple[_Order, ...]  # from no context to the longest

    def code(self, gram: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each gram after the bytes before it, for each language."""
        bits = np.zeros((len(gram), len(self.languages)), np.float32)
        left = np.arange(len(gram))
        for length in reversed(range(len(self.orders))):
            order, now = self.orders[length], gram[left] % self.size ** (length + 1)
            at, seen = order.grams.find(now)
            if length == len(self.orders) - 1:  # the longest contexts, which most bytes have
                bits = order.bits.take(at, axis=0)
                bits[~seen] = 0
            else:
                bits[left[seen]] += order.bits[at[seen]]
            left, now = left[~seen], now[~seen]
            at, known = order.contexts.find(now // self.size)
            bits[left[known]] += order.escapes[at[known]]
        bits[left] += _UNSEEN_BITS
        return bits

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in bits for each language."""
        rows = []
        for piece in text_pieces(texts, 1 << 20):
            data, offsets = text_bytes(piece)
            bits = self.code(_grams(data, offsets, self.symbols, self.size))
            rows.append(np.stack([sums(np.ascontiguousarray(column), offsets) for column in bits.T], axis=1))
        return np.concatenate(rows) if rows else np.zeros((0, len(self.languages)))


def build_model(languages: tuple[str, ...], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> ContextModel:
    """Model from the counts of four-byte grams (first byte highest) of each language."""
    parts = [gram >> shift & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(parts[3])
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    symbols = symbols[_FOLD]
    size, n = len(seen) + 1, len(languages)
    whole = sum(symbols[part] * size ** (3 - k) for k, part in enumerate(parts))
    model = ContextModel(languages, symbols, size, ())
    for length in range(4):
        grams, row = np.unique(whole % size ** (length + 1), return_inverse=True)
        counts = np.bincount(row * n + language, count, len(grams) * n).reshape(-1, n)
        contexts, first, place = np.unique(grams // size, return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(counts, first), np.add.reduceat((counts > 0).astype(float), first)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -np.log2(counts / (total + kinds)[place])
            escapes = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        bits = np.where(counts > 0, own, model.code(grams) + escapes[place])
        order = _Order(_Keys(grams), bits.astype(np.float32), _Keys(contexts), escapes.astype(np.float32))
        model = replace(model, orders=(*model.orders, order))
    return model


def fit(documents: DataFrame, max_bytes: int = 8_000_000) -> ContextModel:
    """Learn from the text and lang of documents; rows without either are left out.

    About ``max_bytes`` bytes of distinct texts a language are used, in whole texts
    chosen by a hash, and at least ``_LEAST_TEXTS`` texts, however long.  Spark
    counts their grams, and only the counts reach the driver.
    """
    known = documents.select("text", "lang").where("lang is not null and length(text) > 0")
    place = F.xxhash64("text", F.lit(11))
    kinds = known.groupBy("lang", place.alias("place")).agg(F.max(F.octet_length("text")).cast("long").alias("n"))
    sizes = {r.lang: r.n for r in kinds.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return ContextModel((), np.zeros(256, np.int64), 1, ())
    first = kinds.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place"))).where(F.col("rank") <= _LEAST_TEXTS)
    least = {r.lang: r.place for r in first.groupBy("lang").agg(F.max("place").alias("place")).collect()}
    last = {k: 2**63 - 1 if n <= max_bytes else max(least[k], int(max_bytes / n * 2**64) - 2**63) for k, n in sizes.items()}
    limit = F.create_map(*(x for k in languages for x in (F.lit(k), F.lit(last[k]).cast("long"))))
    chosen = known.where(place <= limit[F.col("lang")]).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            for k, name in enumerate(languages):
                for piece in text_pieces(batch.column("text").filter(pa.array(lang == name))):
                    gram, n = np.unique(_grams(*text_bytes(piece), _FOLD, 256), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"language": np.full(len(gram), k, np.int32), "gram": gram, "n": n})

    counts = chosen.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    return build_model(languages, *(counts[c].to_numpy() for c in ("language", "gram", "n")))


def identify(model: ContextModel, text: Column | str) -> Column:
    """Struct of the language of a text and its probability from 0 to 1.

    A text that is null or has no letter is ``und`` with probability 0.
    """

    @arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        bits = model.lengths(texts)
        first = bits.argmin(axis=1)
        gap = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(first)), pa.array(1 / (2.0**-gap).sum(axis=1))], ["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(nothing)
