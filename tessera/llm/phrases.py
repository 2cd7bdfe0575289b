"""Phrases of two to four words that occur together more often than apart.

A phrase scores by its count against the counts of its two parts, at the cut
where that is lowest.  Counts only fall when a phrase grows, so the count of a
prefix or suffix bounds the score of every phrase that begins or ends with it.
Growth is best-first: the phrases with the highest bounds grow by a word, and
the threshold falls until the best phrases of every language are settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ragged import text_bytes, text_pieces
from tessera.llm.words import PhraseFilter, cut_words, word_hashes
from tessera.session import checkpoint

LONGEST = 4
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_SEPARATORS = _BREAKS | np.isin(np.arange(256), [*b" \t"])


def _count_part(langs: pa.Array, texts: pa.Array, length: int, keep: Callable[..., np.ndarray] | None) -> pa.RecordBatch:
    """Counts phrases of ``length`` words in some texts: lang, phrase, f."""
    words, owner, starts = cut_words(texts, _SEPARATORS)
    piece = np.cumsum(_BREAKS[text_bytes(texts)[0]], dtype=np.int32)[starts] + owner  # another number in each piece
    coded, lang = words.dictionary_encode(), langs.dictionary_encode()
    code, kinds = coded.indices.to_numpy().astype(np.int64), max(1, len(coded.dictionary))
    at = np.arange(max(0, len(code) - length + 1))
    at = at[piece[at] == piece[at + length - 1]]
    if keep:
        hashes = word_hashes(coded.dictionary)[code]
        at = at[keep(*(hashes[at + k] for k in range(length)))]
    key = lang.indices.to_numpy().astype(np.int64)[owner[at]]
    for k in range(length):
        if k > 1:  # keys stay below kinds to the power of two, times the languages
            key = np.unique(key, return_inverse=True)[1]
        key = key * kinds + code[at + k]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    at = at[first]
    parts = [coded.dictionary.take(pa.array(code[at + k])) for k in range(length)]
    phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
    names, found = langs.take(pa.array(owner[at])), [phrase, pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays([names, *found], ["lang", "phrase", "f"])


def count_phrases(texts: DataFrame, length: int, keep: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in each language: lang, phrase, f.

    ``texts`` has lang and text.  ``keep`` gets the hashes of the first, second,
    ... words of phrases and says which of them to count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_pieces(batch.column(1), max_bytes=4 << 20):
                yield _count_part(batch.column(0).slice(done, len(part)), part, length, keep)
                done += len(part)

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def _ratio(f: Column, rest: Column) -> Column:
    """floor(2,000,000 * f / rest), exact for any counts."""
    wide = f.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    return F.call_function("div", wide, rest.cast("decimal(20,0)"))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score phrases from the counts of their parts.

    Adds k, l and r of the lowest-scoring cut, its score, and begins and ends:
    the highest scores that phrases with this prefix or suffix can have.  A
    phrase with a part that ``counts`` lacks is left out.
    """
    cuts = phrases.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "f", "k", F.size("words").alias("n_words"), _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    f, l, r = F.col("f"), F.col("l"), F.col("r")
    lowest = F.min(F.struct(_ratio(f, l + r).alias("score"), "k", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "f", "n_words").agg(lowest, F.min(_ratio(f, l + f)).alias("begins"), F.min(_ratio(f, r + f)).alias("ends"), F.count("*").alias("cuts"))
    return scored.where("cuts = n_words - 1").select("lang", "phrase", "f", "begins", "ends", "lowest.*")


class _Growth:
    """Which phrases one more word makes of the chosen ones, without those of earlier rounds."""

    def __init__(self, earlier: _Growth | None, scored: DataFrame, floors: DataFrame):
        chosen = scored.join(F.broadcast(floors), "lang")  # a row for each language
        self.rounds = earlier.rounds if earlier else []
        self.rounds = [*self.rounds, tuple(PhraseFilter(chosen.where(f"{side} >= floor")) for side in ("begins", "ends"))]

    def __call__(self, *hashes: np.ndarray) -> np.ndarray:
        *earlier, now = (begins(*hashes[:-1]) | ends(*hashes[1:]) for begins, ends in self.rounds)
        return now & ~reduce(np.logical_or, earlier, np.zeros(len(now), bool))


def collocations(documents: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of two to four words with the highest scores in each language.

    ``documents`` has lang and text; a null lang is ``und``, a null text has no
    words.  A to Z are written in lower case.  Phrases don't reach over line
    breaks and the marks ``.,;:!?``.  Only phrases that occur ``least`` times
    count.  A phrase is left out if a longer one that holds it has at least
    80% of its count.  Returns lang, rank, phrase, its count a, the counts l and
    r of the two parts, the language's words n and the score; ties go to the
    higher count, then to the phrase that comes first in byte order.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = checkpoint(count_phrases(texts, 1).groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase")).agg(F.sum("f").alias("f")))
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    counts = every.where("phrase IS NOT NULL")
    frequent = PhraseFilter(counts)
    pairs = checkpoint(count_phrases(texts, 2, lambda a, b: frequent(a) & frequent(b)).where(F.col("f") >= least))
    counts = counts.unionByName(pairs)
    scored = {2: checkpoint(score_phrases(pairs, counts))}

    # Twice as many pairs as asked for set the first threshold; 0 where there are fewer.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    highest = scored[2].withColumn("place", place).where(F.col("place") <= 2 * top)
    floors = checkpoint(highest.groupBy("lang").agg(F.when(F.count("*") == 2 * top, F.min("score")).otherwise(0).alias("floor")))
    growth, grown = dict.fromkeys(range(3, LONGEST + 1)), {}
    while True:
        for length in growth:
            growth[length] = _Growth(growth[length], scored[length - 1], floors)
            new = checkpoint(count_phrases(texts, length, growth[length]).where(F.col("f") >= least))
            grown[length] = grown[length].unionByName(new) if length in grown else new
            known = reduce(DataFrame.unionByName, grown.values(), counts)
            scored[length] = checkpoint(score_phrases(grown[length], known))
        best = checkpoint(_surviving(reduce(DataFrame.unionByName, scored.values()), reduce(DataFrame.unionByName, grown.values())).join(F.broadcast(floors), "lang").where("score >= floor"))
        settled = floors.join(best.groupBy("lang").count(), "lang", "left").withColumn("settled", (F.col("floor") == 0) | (F.coalesce("count", F.lit(0)) >= top))
        if settled.where("NOT settled").isEmpty():
            break
        floors = checkpoint(settled.select("lang", F.when(F.col("settled"), F.col("floor")).otherwise(F.floor(F.col("floor") / 4)).alias("floor")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def _surviving(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases without a longer one that has at least 80% of their count.

    Phrases one word longer decide: every other that holds a phrase holds one of them, too.
    """
    size = F.size("words")
    held = longer.withColumn("words", F.split("phrase", " ")).select("lang", F.explode(F.array(_words(1, size - 1), _words(2, size - 1))).alias("phrase"), F.col("f").alias("held"))
    held = held.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    wide = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)")
    return scored.join(held, ["lang", "phrase"], "left").where(wide("held") * 100 < wide("f") * 80).drop("held")
