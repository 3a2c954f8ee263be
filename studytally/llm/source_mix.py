"""Mixing of sources to target weights, in blocks of a fixed number of words.

The documents of a source, one after the other, are its stream of words, which is cut into blocks. A source gets as many
slots in the mix as its target asks for. Its slots fall on the output shards by a multinomial draw, so that each
shard is a fair sample of the mix and the source's total stays exact. Slots pass through a pseudorandom permutation
of the source's blocks, a new one each time all blocks have been used, and fetch their blocks by index.
Everything is drawn from hashes, so the same documents always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytally.llm.components import settle
from studytally.llm.row_numbers import numbered

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a source's words may come at most.
REPEATS = 3
#: Words in a block, and blocks in an output shard on average.
BLOCK, SHARD_BLOCKS = 64, 1 << 20
#: Documents in a run whose places are counted in one group; slots that one row grows into.
RUN, CHUNK = 1 << 14, 1 << 14
#: Rounds of the permutation.
ROUNDS = 12


def words(text: Column) -> Column:
    """Number of words, parted by white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``: the words that each source gives to the mix.

    Targets add up to all words. They follow ``weights``, which go round the sources in the order of their
    names, null last. No target exceeds ``repeats`` times its source; what is too much goes to the others by weight.
    """
    ordered = numbered(sizes.orderBy(F.col("source").asc_nulls_last()), "place")
    weighted = ordered.withColumn("weight", F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")).cast("double"))
    most, level = F.col("source_size") * float(repeats), 0.0
    # Each pass shares among the sources below their limit what the full ones leave; the level only rises.
    while True:
        full = most <= F.col("weight") * level
        total, held, free = weighted.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if not free or (total - held) / free <= level:
            break
        level = (total - held) / free
    return weighted.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """``index`` (0 to ``size`` - 1) at its place in a pseudorandom permutation that ``key`` picks.

    In each round every index has one partner, and a hash of the two decides whether they swap places.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, partner), turn, *key) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` (``row``, ``doc_id``, ``source``, ``size``) with ``start``: the words of the same source before each.

    Documents are counted in runs that a hash deals, then the runs of a source, so no source lies in one group.
    """
    runs = max(1, docs.count() // RUN)
    dealt = docs.withColumn("run", F.pmod(F.xxhash64("doc_id", "size"), F.lit(runs))).withColumn("before", F.sum("size").over(
        Window.partitionBy("source", "run").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    ))
    lengths = docs.groupBy("source", F.pmod(F.xxhash64("doc_id", "size"), F.lit(runs)).alias("run")).agg(F.sum("size").alias("length"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select(F.col("source").alias("of"), F.col("run").alias("nth"), F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("nth"))
    return dealt.join(offsets.hint("merge"), same).select("row", "doc_id", "source", "size", (F.col("offset") + F.coalesce("before", F.lit(0))).alias("start"))


def slots(shares: DataFrame, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``source``, ``slot`` (its number in the source) and ``block``."""
    n = F.ceil(F.col("source_size") / block).cast("long")
    counted = shares.where("source_size > 0").select("source", n.alias("blocks"), F.round(F.col("target") * n / F.col("source_size")).cast("long").alias("slots"))
    shards = max(1, round((counted.agg(F.sum("slots")).first()[0] or 0) / shard_blocks))
    parts = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = counted.where("slots > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(CHUNK).cast("long"))).alias("first"))
    last = F.least(F.col("first") + CHUNK, F.col("slots")) - 1
    each = chunks.repartition(parts, "source", "first").select("source", "blocks", F.explode(F.sequence("first", last)).alias("slot"))
    turn, key = F.floor(F.col("slot") / F.col("blocks")), F.coalesce("source", F.lit(""))
    return each.select(
        F.pmod(F.xxhash64(F.lit(seed), key, "slot"), F.lit(shards)).alias("shard"),
        "source",
        "slot",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), key, turn).alias("block"),
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    repeats: int = REPEATS,
    block: int = BLOCK,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the spans of words that make up the mix.

    The first table has a row per input row: ``row`` (its number in this run), ``doc_id``, ``source``, ``size`` in words, ``source_size`` and
    ``target``. The second has a row per document in a slot: ``shard``, ``source``, ``slot``, ``row``, ``doc_id``, ``first`` (the document's words
    before the span) and ``length``. Null and blank texts have no words and no spans. Repeated rows are mixed
    like others. A null source is a source of its own. A source's words in the mix miss its target by less than a block.
    """
    rows = settle(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words(F.col(text)).alias("size"), F.monotonically_increasing_id().alias("row")))
    shares = settle(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats))
    named = shares.withColumnRenamed("source", "of")
    listed = rows.join(F.broadcast(named) if shares.count() <= 100_000 else named, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    start, end = F.col("start"), F.col("start") + F.col("size")
    cut = _placed(rows.where("size > 0")).select("*", F.explode(F.sequence(F.floor(start / block), F.floor((end - 1) / block))).alias("nth"))
    low, high = F.greatest(start, F.col("nth") * block), F.least(end, (F.col("nth") + 1) * block)
    pieces = cut.select(F.coalesce("source", F.lit("")).alias("of"), F.col("source").isNull().alias("unnamed"), "nth", "row", "doc_id", (low - start).alias("first"), (high - low).alias("length"))
    drawn = slots(shares, block, shard_blocks, seed).withColumn("of", F.coalesce("source", F.lit(""))).withColumn("unnamed", F.col("source").isNull()).withColumnRenamed("block", "nth")
    # Both sides grow with the corpus, which Spark cannot see before it has cut the rows up.
    return listed, drawn.join(pieces.hint("merge"), ["of", "unnamed", "nth"]).select("shard", "source", "slot", "row", "doc_id", "first", "length")
