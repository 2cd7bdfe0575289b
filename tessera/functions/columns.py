"""Scalar functions as native Spark Columns (no Python UDF on the row path)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_token(c, pattern: str, group: int = 1) -> Column:
    """First match of a capture group; NULL (not '') when the pattern does not match."""
    return F.nullif(F.regexp_extract(col(c), pattern, group), F.lit(""))


# A title is the run of letters right before the first full stop that follows a space.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def name_title(c) -> Column:
    return extract_token(c, TITLE_PATTERN)


def split_part(c, sep: str, index: int) -> Column:
    """The index-th piece (0-based) of a string split at a literal separator, NULL if absent."""
    pieces = F.split(col(c), _regex_quote(sep))
    return F.try_element_at(pieces, F.lit(index + 1))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def cross_key(cols: Sequence, sep: str = "_") -> Column:
    """Concatenated segment label; NULL when any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def bool_text(c) -> Column:
    """Booleans as capitalised text: True / False."""
    return F.when(col(c), F.lit("True")).when(~col(c), F.lit("False"))


def parse_date(c, *formats: str) -> Column:
    """Parse trimmed text with the first format that yields a real calendar day."""
    t = F.trim(col(c))
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def parse_local_time(c, fmt: str) -> Column:
    """Parse text to a local time without zone (NULL when it does not parse).

    The tolerant parse decides validity; the exact parse to a zone-less time
    only runs on text known to parse, so wall-clock times are kept as written.
    """
    ok = F.try_to_timestamp(col(c), F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(col(c), F.lit(fmt)))


def calendar_parts(datetime_text) -> dict[str, Column]:
    """Year, month, day, hour, weekday name and code (Sunday = 0) of 'yyyy-MM-dd HH:mm:ss' text.

    Parts come from the date and time texts on either side of the space; a
    text that does not split or parse gives NULL in every part.
    """
    t = col(datetime_text)
    ts = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = ts.isNotNull()
    date_txt = F.try_element_at(F.split(t, " "), F.lit(1))
    time_txt = F.try_element_at(F.split(t, " "), F.lit(2))
    d = F.to_date(ts)

    def part(x: Column) -> Column:
        return F.when(ok, x)

    return {
        "year": part(F.try_element_at(F.split(date_txt, "-"), F.lit(1)).cast("int")),
        "month": part(F.try_element_at(F.split(date_txt, "-"), F.lit(2)).cast("int")),
        "day": part(F.try_element_at(F.split(date_txt, "-"), F.lit(3)).cast("int")),
        "hour": part(F.try_element_at(F.split(time_txt, ":"), F.lit(1)).cast("int")),
        "weekday_name": part(F.date_format(d, "EEEE")),
        "weekday_code": part((F.dayofweek(d) - 1).cast("int")),
    }


def days_between(start, end) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


# Month ordinals count months from January 2013 (block 0).
ORIGIN_YEAR = 2013


def block_month(block) -> Column:
    return (F.pmod(col(block), F.lit(12)) + 1).cast("int")


def block_year(block) -> Column:
    return (F.lit(ORIGIN_YEAR) + F.floor(col(block) / 12)).cast("int")


def block_first_day(block) -> Column:
    return F.make_date(block_year(block), block_month(block), F.lit(1))


def date_block(d) -> Column:
    """Month ordinal of a date: 12*(year-2013) + month - 1."""
    return (F.lit(12) * (F.year(col(d)) - ORIGIN_YEAR) + F.month(col(d)) - 1).cast("int")


def round_half_up(c, step: float) -> Column:
    """Round to a multiple of ``step``, halves away from below (floor(x/step + 0.5)*step)."""
    return F.floor(col(c) / F.lit(step) + F.lit(0.5)) * F.lit(step)


def map_values(c, mapping: Mapping, default=None) -> Column:
    """Dictionary recode; unmapped values become ``default`` (NULL by default)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def band(c, edges: Sequence[float]) -> Column:
    """Right-closed ordinal bands: x <= edges[0] is 0, ..., above the last edge is len(edges)."""
    x = col(c)
    out = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        out = F.when(x <= F.lit(edges[i]), F.lit(i)).otherwise(out)
    return F.when(x.isNotNull(), out.cast("int"))


def log_target(c) -> Column:
    return F.log1p(col(c))


def from_log_target(c) -> Column:
    """Inverse of ln(1+y), floored at 0."""
    return F.greatest(F.expm1(col(c)), F.lit(0.0))
