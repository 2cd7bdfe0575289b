"""Document quality from text statistics, by gradient-boosted trees on histograms.

The statistics of every whole text are computed on its bytes with numpy.  Trees
are grown level by level on binned statistics and kept as flat arrays, so a batch
of documents walks down all trees by array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.ragged import sums, text_bytes, text_pieces

FEATURES = (
    "log_words", "mean_word_bytes", "letter_share", "digit_share", "symbol_share", "punctuation_share", "upper_share",
    "wide_share", "words_ending_in_symbols", "same_as_word_before", "distinct_words", "most_frequent_word", "words_per_line",
)
_LETTER, _UPPER, _DIGIT, _SYMBOL, _PUNCTUATION, _SPACE, _WIDE = range(7)


def _byte_classes() -> np.ndarray:
    kind = np.full(256, _SYMBOL, np.uint8)
    kind[128:] = _WIDE
    for members, value in ((b"abcdefghijklmnopqrstuvwxyz", _LETTER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER), (b"0123456789", _DIGIT), (b".,;:!?'\"()-", _PUNCTUATION), (b" \t\n\x0b\x0c\r", _SPACE)):
        kind[list(members)] = value
    return kind


_KINDS = _byte_classes()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty or null text has zeros."""
    # A byte of text takes some 80 bytes of working memory, so the pieces are small.
    rows = [_statistics(piece) for piece in text_pieces(texts, 1 << 20)]
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


def _statistics(texts: pa.Array) -> np.ndarray:
    n = len(texts)
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    kinds = _KINDS[data]
    owner = np.repeat(np.arange(n), sizes)
    count = np.bincount(owner * 8 + kinds, minlength=8 * n).reshape(n, 8)
    lines = sums(data == 10, offsets) + 1

    # Words: runs of visible bytes inside a text.
    visible = kinds != _SPACE
    starts = visible.copy()
    starts[1:] &= ~visible[:-1] | (owner[1:] != owner[:-1])
    ends = visible.copy()
    ends[:-1] &= ~visible[1:] | (owner[1:] != owner[:-1])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    lengths, of = ends - starts + 1, owner[starts]
    n_words = np.bincount(of, minlength=n)
    word_offsets = np.concatenate([[0], np.cumsum(n_words)])

    # A word's fingerprint is the sum of its bytes' codes by place.
    power = np.cumprod(np.full(int(lengths.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    begun = np.zeros(len(data), np.int64)
    begun[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(begun)
    codes = np.where(visible, (data.astype(np.uint64) + 1) * power[np.minimum(place, len(power) - 1)], 0).astype(np.uint64)
    word = np.add.reduceat(codes, starts) if len(starts) else np.zeros(0, np.uint64)
    same = np.zeros(len(word), np.int64)
    same[1:] = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((word, of))
    by, new = word[order], np.ones(len(word), bool)
    new[1:] = (by[1:] != by[:-1]) | (of[order][1:] != of[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(word)))
    distinct = np.bincount(of[order][new], minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, of[order][new], runs)

    inked = np.maximum(sizes - count[:, _SPACE], 1)
    words = np.maximum(n_words, 1)
    columns = [
        np.log1p(n_words), sums(lengths, word_offsets) / words, (count[:, _LETTER] + count[:, _UPPER] + count[:, _WIDE]) / inked,
        count[:, _DIGIT] / inked, count[:, _SYMBOL] / inked, count[:, _PUNCTUATION] / inked, count[:, _UPPER] / inked, count[:, _WIDE] / inked,
        sums(kinds[ends] == _SYMBOL, word_offsets) / words, sums(same, word_offsets) / words, distinct / words, most / words, n_words / lines,
    ]
    return np.where(n_words[:, None] > 0, np.stack(columns, axis=1), 0.0)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth as arrays: by tree and inner node, and by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
    """Fit boosted trees by logistic loss.

    Without rows the score is 0.5 for everything; with labels of one kind only it
    is a constant near that label.
    """
    n, n_features = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    shape = (n_trees, inner)
    feature, threshold, leaf = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((n_trees, inner + 1))
    if n == 0 or labels.min() == labels.max():
        return BoostedTrees(feature[:0], threshold[:0], leaf[:0], base)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(n_features)], axis=1)
    cell = binned + np.arange(n_features) * bins
    margin = np.full(n, base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            key = ((node - first)[:, None] * n_features * bins + cell).ravel()
            histogram = [np.bincount(key, np.repeat(x, n_features), width * n_features * bins).reshape(width, n_features, bins) for x in (gradient, hessian)]
            left = [h.cumsum(axis=2)[:, :, :-1] for h in histogram]
            both = [h.sum(axis=2, keepdims=True) for h in histogram]
            value = lambda g, h: g**2 / (h + smoothing)
            gain = value(*left) + value(both[0] - left[0], both[1] - left[1]) - value(*both)
            best = gain.reshape(width, -1).argmax(axis=1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-6
            f, b = best // (bins - 1), best % (bins - 1)
            feature[t, first : first + width] = f
            threshold[t, first : first + width] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, hessian, inner + 1) + smoothing)
        margin += leaf[t, at]
    return BoostedTrees(feature, threshold, leaf, base)


@arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> BoostedTrees:
    """Fit on the texts of labelled documents, joined by ``doc_id``.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their
    id; only their ids are broadcast and only their statistics reach the driver.
    Rows with a null id, label or text are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where("doc_id is not null and label is not null")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", "text").where("text is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", text_statistics("text").alias("x")).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(FEATURES))
    return fit_trees(x, rows["label"].to_numpy())


def score(model: BoostedTrees, text: Column | str) -> Column:
    """Quality of a text from 0 to 1, from its whole content; null counts as empty."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return scores(text)
