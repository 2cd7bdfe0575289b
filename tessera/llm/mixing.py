"""Mixing sources to target weights, in blocks of words.

The documents of a source form one long sequence of words, cut into blocks of
equal length.  A source's target gives its number of slots in the mix.  The
slots are dealt to output shards at random, so the sources' counts in a shard are
a multinomial draw under the fixed totals.  A pseudorandom permutation of the
source's block numbers, a new one for each pass over it, maps slots to blocks.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

_ROUNDS = 24
_PER_ROW = 4096  # slots made from one row
_PER_BUCKET = 1000  # documents of all sources placed in one bucket
_SPACES = " \t\n\x0b\f\r"
#: Before each word, but not within the white space that follows a word.
_BEFORE_WORDS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size.  Sources by code point, null last, get the
    weights in turn and share ``volume`` times all sizes.  No target exceeds ``most``
    times its source's size; the rest is shared again among the others.  Adds
    source_no, from 0, and target.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)).cast("double")
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    rows = rows.withColumn("limit", most * F.col("source_size"))
    # In order of limit by weight, the sources at their limit come first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("at_limit", F.col("level") * F.col("weight") >= F.col("limit"))
    shared = F.min(F.when(~F.col("at_limit"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    target = F.when(F.col("at_limit"), F.col("limit")).otherwise(shared * F.col("weight"))
    return rows.withColumn("target", target).select("source", "source_no", "source_size", "target")


def permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 ... n - 1, another for each key (swap or not, by rounds)."""

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def draw(sources: DataFrame, seed: int, shard_slots: int, tasks: int) -> DataFrame:
    """The mix's slots: source_no, block, shard, slot and words, the number taken from the block's start."""
    passes = F.floor(F.col("words_due") / F.col("source_size"))
    rest = F.col("words_due") - F.col("passes") * F.col("source_size")
    rows = sources.where("source_size > 0").withColumn("words_due", F.round("target").cast("long")).withColumn("passes", passes).withColumn("rest", rest)
    rows = rows.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / F.col("block_words")))
    rows = rows.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)).where("slots > 0")
    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _PER_ROW)))).repartition(tasks, "source_no", "part")
    first = F.col("part") * _PER_ROW
    slots = parts.withColumn("slot", F.explode(F.sequence(first, F.least(first + _PER_ROW, "slots") - 1)))
    done = F.floor(F.col("slot") / F.col("blocks"))
    key = F.xxhash64(F.lit(seed), "source_no", done)
    last = F.col("rest") - (F.col("slots") - 1 - F.col("passes") * F.col("blocks")) * F.col("block_words")
    return slots.select(
        "source_no",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards")).alias("shard"),
        "slot",
        F.when((F.col("slot") == F.col("slots") - 1) & (F.col("rest") > 0), last).otherwise(F.col("block_words")).alias("words"),
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5, most: float = 2.0, block_words: int = 256, shard_slots: int = 100_000, seed: int = 17) -> DataFrame:
    """Mix documents (doc_id, text, source, other columns) to target weights.

    Returns the documents' columns for every piece of a document that lies in one
    block, as often as the mix takes it, with ``text`` cut to the words taken, and
    one column ``mix``: a struct of row (same for all pieces of a document's row),
    size and source_size (words), target (of the source), shard, slot and taken
    (words).  A piece that the mix leaves out, or a document without words, has one
    row with taken 0 and an empty text.  Other columns keep their names and values,
    but one named ``mix`` is replaced.

    The same rows give the same mix on every run.
    """
    rows = documents.select(F.struct(*documents.columns).alias("doc"), F.col("doc_id").alias("id"), F.col("source").alias("source"), F.col("text").alias("text"))
    rows = rows.withColumn("size", word_count(F.col("text")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = checkpoint(
        targets(sizes, weights, volume, most)
        .withColumn("blocks", blocks)
        .withColumn("block_words", F.ceil(F.col("source_size") / F.greatest("blocks", F.lit(1))))
    )
    total = sources.agg(F.count("*").alias("n"), F.coalesce(F.sum("source_size"), F.lit(0)).alias("words")).first()
    few = total.n <= 100_000
    tasks = 1 + int(volume * total.words) // (block_words * _PER_ROW)
    known = F.broadcast(sources) if few else sources
    rows = rows.join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    # A row's place in its source's sequence: first among the rows of a bucket, then the buckets.
    buckets = max(1, -(-documents.count() // _PER_BUCKET))
    spread = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")), F.lit(seed))  # rows without an id by their texts
    rows = rows.withColumn("bucket", F.pmod(spread, F.lit(buckets)))
    totals = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("base", F.coalesce(F.sum("bucket_size").over(before("source_no").orderBy("bucket")), F.lit(0))).drop("bucket_size")
    inner = before("source_no", "bucket").orderBy("id", F.xxhash64("text"))
    place = Window.partitionBy("source_no", "bucket").orderBy("id", F.xxhash64("text"))
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(inner), F.lit(0))).withColumn("nth", F.row_number().over(place))
    rows = rows.join(totals, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("base"))
    rows = rows.withColumn("row", F.struct("source_no", "bucket", "nth")).withColumn("tokens", F.split(F.ltrim("text", F.lit(_SPACES)), _BEFORE_WORDS))

    first, last = F.floor(F.col("start") / F.col("block_words")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block_words"))
    pieces = rows.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    begin = F.greatest(F.col("start"), F.col("block") * F.col("block_words"))
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
    pieces = pieces.select(
        "doc", "row", "size", "source_size", "target", "source_no", "block",
        (begin - F.col("block") * F.col("block_words")).alias("from"),
        (end - begin).alias("length"),
        F.slice("tokens", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")).alias("tokens"),
    )
    drawn = pieces.join(draw(sources, seed, shard_slots, tasks).hint("merge"), ["source_no", "block"], "left")
    taken = F.when(F.col("words") > F.col("from"), F.least("length", F.col("words") - F.col("from"))).otherwise(0)
    text = F.coalesce(F.array_join(F.slice("tokens", 1, taken.cast("int")), ""), F.lit(""))
    columns = [text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in documents.columns if c != "mix"]
    return drawn.select(*columns, F.struct("row", "size", "source_size", "target", "shard", "slot", taken.alias("taken")).alias("mix"))
