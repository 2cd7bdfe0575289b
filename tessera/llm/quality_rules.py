"""Quality rules as a ledger: each rule is evaluated once, policies come later.

:func:`ledger` measures a text and stores one failure bit for each rule.  A
policy is a named set of rules, hence a bit mask; applying another policy, or
leaving a rule out, only reads the stored bits.  Everything is a Column
expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5

#: Rules in the order of their bits: a text fails where the condition on its measurements holds.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "spaced_word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars - m.n_unspaced > 20 * m.n_words),
}
#: Rules of each policy by its version.  Versions stay as they are; a change gets a new one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "full-1": ("few_words", "repeated_passages", "symbols", "word_length", "duplicate_lines"),
    "full-2": ("few_words", "repeated_passages", "symbols", "spaced_word_length", "duplicate_lines"),
}
#: Characters of scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << k for k, name in enumerate(RULES) if name in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in the text, the first one included."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            same = lambda row, j: F.coalesce(F.get(rows, j)["h"] == row["h"], F.lit(False))
            again = F.filter(rows, lambda row, j: same(row, j - 1) | same(row, j + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda row: F.sequence(row["i"], row["i"] + _WINDOW - 1)))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(placed, positions))

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(_WINDOW))))
    return F.when(F.size(words) <= _WINDOW, 0).otherwise(bound(hashes, covered))


def ledger(text: Column | str) -> Column:
    """Measurements and failure bits of a text as a struct.

    Fields, all long: n_words, word_chars (characters in words), n_symbols,
    n_lines (with a word), n_dup_lines (equal to an earlier line), n_repeat_words
    (in five-word windows that occur twice or more), n_unspaced (where words average
    over 20 characters: those of scripts without spaces between words, else 0) and
    failures (bit k: rule k of ``RULES`` fails).  Null counts as an empty text, which has no words.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def measured(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
            "n_repeat_words": _repeat_words(words),
        }
        return bound(lines, lambda x: F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items()),
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ))

    def with_unspaced(m: Column) -> Column:
        others = F.length(F.regexp_replace(text, _UNSPACED, ""))
        return m.withField("n_unspaced", F.when(m.word_chars > 20 * m.n_words, F.length(text) - others).otherwise(0).cast("long"))

    def judged(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(RULES.values())]
        return m.withField("failures", sum(bits[1:], bits[0]).cast("long"))

    return bound(bound(bound(F.array_remove(F.split(text, _SPACES), ""), measured), with_unspaced), judged)


def passes(failures: Column, policy: str) -> Column:
    """Whether a text passes all rules of a policy, from its stored bits."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def ablations(failures: DataFrame, policy: str, column: str = "failures") -> DataFrame:
    """For each rule of a policy: texts that fail it, that fail it alone, and that are kept without it.

    The bits are first counted by their value, of which there are at most
    2 ** number of rules.
    """
    counts = failures.groupBy(F.col(column).bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << k).alias("bit")) for k, name in enumerate(RULES) if name in POLICIES[policy]]
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        counts.select("n", "bits", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
            total(F.col("bits") == F.col("bit")).alias("n_failed_alone"),
            total((F.col("bits") == 0) | (F.col("bits") == F.col("bit"))).alias("n_kept_without"),
        )
    )
