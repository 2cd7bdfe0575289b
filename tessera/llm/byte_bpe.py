"""Byte-level BPE encoding and decoding by a rank queue under a hierarchical bitmap.

All pre-tokens of a batch lie in one linked list of tokens, with breaks
between them.  A bucket for each merge rank holds the positions where a pair
of that rank starts.  A bitmap over the buckets, with a bitmap over its words
and so on, gives the lowest waiting rank by find-first-set.  Entries whose pair
has changed meanwhile are stale and skipped.  The work grows with the number of
merges, also for a pre-token of a million characters.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.files import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tessera.llm.ragged import PieceEncoder, distinct, spans, text_pieces

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int32).max


class RankQueue:
    """Buckets of positions by rank; ``pop`` returns the lowest rank that has any."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = []
        while True:
            n_ranks = n_ranks // 64 + 1
            self.levels.append([0] * n_ranks)
            if n_ranks == 1:
                break

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
            if rank in self.buckets:
                self.buckets[rank].append(part)
                continue
            self.buckets[rank] = [part]
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for a file of ranks: base64 bytes and rank on each line."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.n_ranks = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    keys.append(a << 32 | b)
                    merged.append(rank)
        order = np.argsort(np.array(keys, np.int64))
        self.keys = np.concatenate([np.array(keys, np.int64)[order], [np.iinfo(np.int64).max]])
        self.merged = np.concatenate([np.array(merged, np.int32)[order], [_NONE]]).astype(np.int32)
        # After a merge into one of these, a pair with a lower rank may arise beside it.
        part = np.concatenate([self.keys[:-1] >> 32, self.keys[:-1] & 0xFFFFFFFF])
        self.unsteady = np.zeros(self.n_ranks, bool)
        self.unsteady[part[part >= np.tile(self.merged[:-1], 2)]] = True
        vocabulary = [b""] * self.n_ranks
        for token, rank in ranks.items():
            vocabulary[rank] = token
        self.token_bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
        self.token_lengths = np.array([len(t) for t in vocabulary], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.split = regex.compile(SPLIT)
        self.encoder = PieceEncoder(self.encode_pieces, max_pieces=400_000)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right & 0xFFFFFFFF
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of pre-tokens; returns all tokens and their number in each pre-token."""
        n = len(data)
        token = np.append(self.byte_ids[data], -1)
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = n  # position n stands for "none"
        before[(ends - lengths[lengths > 0])] = n
        rank = np.full(n + 1, _NONE, np.int32)
        pairs = np.flatnonzero(after[:n] < n)
        rank[pairs] = self.pair_ranks(token[pairs], token[after[pairs]])
        queue = RankQueue(self.n_ranks)
        pairs = pairs[rank[pairs] != _NONE]
        queue.push(rank[pairs], pairs)
        while (found := queue.pop()) is not None:
            now, at = found
            at = distinct(at[rank[at] == now])
            if not len(at):
                continue
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():
                # Of pairs that overlap in a row, the first, third, fifth ... merge.
                index = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), index, 0))
                at = at[(index - head) % 2 == 0]
            if len(at) > 1 and self.unsteady[now]:
                at, later = self._until_lower(now, at, token, after, before, word)
                queue.push(np.full(len(later), now), later)
            gone = after[at]
            token[at] = now
            after[at] = after[gone]
            before[after[at]] = at
            token[gone], rank[gone] = -1, _NONE
            left = before[at]
            changed = distinct(np.concatenate([at, left[left < n]]))
            changed = changed[token[changed] >= 0]
            follower = after[changed]
            new = np.where(follower < n, self.pair_ranks(token[changed], token[follower]), _NONE)
            rank[changed] = new
            queue.push(new[new != _NONE], changed[new != _NONE])
        alive = token[:n] >= 0
        return token[:n][alive], np.bincount(word[alive], minlength=len(lengths))

    def _until_lower(self, now, at, token, after, before, word) -> tuple[np.ndarray, np.ndarray]:
        """Merges that may go ahead at once, and those that wait.

        Merges go from left to right.  Where one brings up a pair of a lower
        rank, that pair comes before the later merges of the same pre-token.
        """
        joined = np.concatenate([[False], after[after[at[:-1]]] == at[1:]])
        left = np.where(joined, now, token[before[at]])
        right = token[after[after[at]]]
        lower = np.minimum(self.pair_ranks(left, np.full(len(at), now)), self.pair_ranks(np.full(len(at), now), right)) < now
        if not lower.any():
            return at, at[:0]
        earlier = np.cumsum(lower) - lower
        first = np.maximum.accumulate(np.where(np.concatenate([[True], word[at[1:]] != word[at[:-1]]]), np.arange(len(at)), 0))
        waits = earlier > earlier[first]
        return at[~waits], at[waits]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts and their number in each text."""
        found = [self.split.findall(p) for p in pieces]
        distinct: dict[str, int] = {}
        word = np.fromiter((distinct.setdefault(w, len(distinct)) for f in found for w in f), np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(f) for f in found])
        raw = [w.encode() for w in distinct]
        data, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(w) for w in raw], np.int64)
        del found, distinct, raw  # the merges need that memory
        ids, counts = self.merge(data, sizes)
        starts, lengths = np.cumsum(counts) - counts, counts[word]
        return ids[spans(starts[word], lengths)], np.bincount(owner, lengths, len(pieces)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as a list array; null and empty texts give an empty list."""
        parts = []
        for piece in text_pieces(texts, 4 << 20):
            ids, offsets = self.encoder(piece)
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array, max_ids: int = 1 << 20) -> pa.Array:
        """The bytes of each list of ids."""
        out, ends = [], np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
        start = 0
        while start < len(ids):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_ids, side="right")) - 1)
            flat = ids.slice(start, stop - start).flatten().to_numpy()
            lengths = self.token_lengths[flat]
            data = self.token_bytes[spans(self.token_starts[flat], lengths)]
            offsets = np.concatenate([[0], np.cumsum(lengths)])[ends[start : stop + 1] - ends[start]]
            out.append(pa.Array.from_buffers(pa.binary(), stop - start, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]))
            start = stop
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())


@lru_cache(1)
def _loaded(name: str) -> ByteBpe:
    """The encoder of a file sent with the job, kept for all tasks of a worker."""
    return ByteBpe.from_file(SparkFiles.get(name))


def _shipped(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(spark: SparkSession, text: Column | str, ranks_path: str) -> Column:
    """Token ids (array<int>) of a text column by the rank file at ``ranks_path``.

    Every match of the split pattern is encoded separately, without special
    tokens.  Null and empty texts give an empty array; no text is cut.
    """
    name = _shipped(spark, ranks_path)

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _loaded(name).encode(texts)

    return ids(text)


def decode(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """The bytes (binary) that an array of token ids stands for; null gives empty bytes."""
    name = _shipped(spark, ranks_path)

    @arrow_udf("binary")
    def data(tokens: pa.Array) -> pa.Array:
        return _loaded(name).decode(tokens)

    return data(ids)


def round_trip(spark: SparkSession, text: Column | str, ranks_path: str) -> Column:
    """A struct of a text's token ids and ``data``, the bytes that these ids decode to.

    Same as :func:`encode` and then :func:`decode`, but each text is encoded once:
    Spark would evaluate the inner function again for each use of the ids.
    """
    name = _shipped(spark, ranks_path)

    @arrow_udf("struct<ids: array<int>, data: binary>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "data"])

    return both(text)
