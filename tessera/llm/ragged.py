"""Small numpy and Arrow helpers for columns of texts and of lists."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space at either end of a text or beside other white space, ASCII or not.
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BLANKS = rf"^ | $| {_BLANK}|{_BLANK} "
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def text_pieces(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Slice a string array so that each slice holds about ``max_bytes`` of text.

    A single longer text forms a slice of its own.  Null counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array in one array, and each text's offsets in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def space_cuts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each single space between two visible characters.

    Returns the pieces without that space and the offsets of each text's
    pieces.  Byte-level split patterns never match across such a cut.
    """
    mixed = pc.match_substring_regex(texts, _BLANKS).to_numpy(zero_copy_only=False)
    if not mixed.any():
        parts = pc.split_pattern(texts, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        return parts.flatten(), offsets - offsets[0]
    # White space of other kinds or lengths lies beside some space: cut these texts with care.
    lists = [_SAFE_CUT.split(t) if m else t.split(" ") for t, m in zip(texts.to_pylist(), mixed)]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return pa.array([p for x in lists for p in x], pa.large_string()), offsets


class PieceEncoder:
    """Token ids of texts, where every distinct piece between spaces is encoded once.

    ``encode`` maps a list of strings to their ids in one array and the number
    of ids of each.  The encoder keeps at most ``max_pieces`` results; when they
    are exceeded, it starts afresh, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_pieces: int = 600_000):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _rows(self, pieces: list[str]) -> np.ndarray:
        new = [p for p in pieces if p not in self.known]
        if new and len(self.known) + len(new) > self.max_pieces and self.known:
            self._clear()
            new = pieces
        if new:
            ids, lengths = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's offsets in it."""
        pieces, offsets = space_cuts(texts)
        coded = pieces.dictionary_encode()
        # Every piece but a text's first has the space before it back.
        key = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        key[offsets[:-1]] -= 1
        used = np.zeros(2 * len(coded.dictionary), bool)
        used[key] = True
        used = np.flatnonzero(used)
        words = coded.dictionary.take(pa.array(used // 2)).to_pylist()
        row = np.zeros(2 * len(coded.dictionary), np.int64)
        row[used] = self._rows([" " + w if u % 2 else w for w, u in zip(words, used.tolist())])
        row = row[key]
        lengths = self.lengths[row]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[spans(self.starts[row], lengths)], ends[offsets]
