"""Mixing of sources to target weights in blocks of equal token counts.

1. Targets: the wanted total is shared by weight. No source gives more than
   ``max_passes`` times its size; what it cannot give is shared by the others.
2. Quotas: every shard has the same number of equal blocks. Sainte-Lague
   apportionment gives them to the sources with the highest quotients
   ``target / (2 k + 1)``, so each source has a whole number of blocks per shard.
   A source gives just these blocks where they are within a hundredth of its target.
3. Rests: for small sources a block is too coarse, and full ones can't give more
   than their limit. They keep the blocks that fit, and what is missing of their
   targets is laid end to end, source after source, and cut into one equal
   part per shard. So they give their targets to the word.
4. Selection: the words of a source, its documents in a seeded order, are cut
   into blocks. A seeded permutation puts the blocks in line, and the source
   gives the words from the start of that line, more than once round if needed.

Only the summary of one row per source is ranked as a whole. The running word
counts that place a document in its source are built from sums over 4,096
slices of each source, so one source may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.storage import stage

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
# Largest gap between quota and target, as a share of the target, at which the quota stands.
NEAR = 0.01
_PRIME = 2147483647


def source_targets(sources: DataFrame, total: Column, max_passes: int) -> DataFrame:
    """Add ``target`` to rows of (source, weight, source_size).

    A source is full when the total suffices to raise all sources in step to
    its own limit per weight; the rest goes to the others by weight.
    """
    limit = max_passes * F.col("source_size")
    everyone = Window.partitionBy()
    upto = Window.orderBy("per_weight").rangeBetween(Window.unboundedPreceding, 0)
    full = F.col("limits_upto") + F.col("per_weight") * (F.col("weights") - F.col("weights_upto")) <= F.col("total")
    level = (F.col("total") - F.col("full_limits")) / F.nullif(F.col("open_weights"), F.lit(0.0))
    return (
        sources.withColumns({"total": total.cast("double"), "per_weight": limit / F.col("weight")})
        .withColumns({"limits_upto": F.sum(limit).over(upto), "weights_upto": F.sum("weight").over(upto), "weights": F.sum("weight").over(everyone)})
        .withColumn("full", full)
        .withColumns({"full_limits": F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everyone), "open_weights": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)})
        .withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(F.col("weight") * level))
        .drop("total", "per_weight", "limits_upto", "weights_upto", "weights", "full", "full_limits", "open_weights")
    )


def apportion(sources: DataFrame, seats: int) -> DataFrame:
    """Add ``quota``: ``seats`` shared by ``target`` with the highest Sainte-Lague quotients.

    Quotients above ``votes / (2 seats - n)`` surely win and those below
    ``votes / (2 seats + n)`` surely lose, for n sources. Only the few between
    are ranked. Equal quotients go to the source that comes first.
    """
    votes, n = sources.where("target > 0").agg(F.sum("target"), F.count("*")).first()
    if not votes or not seats:
        return sources.withColumn("quota", F.lit(0).cast("long"))
    low = votes / (2 * seats + n + 2)

    def reached(quotient: float) -> Column:
        return F.floor((F.col("target") / quotient + 1) / 2)

    sure = reached(votes / (2 * seats - n - 2)) if 2 * seats > n + 2 else F.lit(0).cast("long")
    sources = sources.withColumn("sure", sure)
    left = seats - sources.agg(F.sum("sure")).first()[0]
    contested = sources.where("target > 0").select("source_no", "target", F.explode(F.sequence("sure", reached(low))).alias("k"))
    order = Window.orderBy(F.desc(F.col("target") / (2 * F.col("k") + 1)), "source_no")
    won = contested.withColumn("place", F.row_number().over(order)).where(F.col("place") <= left).groupBy("source_no").agg(F.count("*").alias("won"))
    return sources.join(won, "source_no", "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "won")


def mix_sources(
    docs: DataFrame,
    weights: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.5,
    max_passes: int = 2,
    shards: int = 8,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """One row per document with what the mix takes from it.

    ``weights`` gives a source's positive weight from the column ``source_no``,
    its place from 1 in the order of source names, null last. The mix has
    ``share`` times the words of all documents.

    Returns ``(id, size, source, source_size, target, taken, pieces)``. A piece
    ``(shard, first_word, n_words)`` is a run of words that one shard gets;
    ``taken`` is the sum of their lengths. Over a source it is its quota of whole
    blocks, or the target rounded to whole words where the quota is not near it. Null texts and texts without words
    have size 0 and no piece. Null sources are a source of their own. Rows that
    repeat an id are separate documents. Other columns are ignored.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 20), F.lit(SLICES)).alias("slice"),
    )
    sizes = stage(sizes, "sizes")
    slices = stage(sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")

    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, -(-int(share * total) // (shards * blocks_per_shard)))
    targets = stage(source_targets(sources.withColumn("weight", weights.cast("double")), F.lit(share * total), max_passes), "targets")
    quotas = apportion(targets, round(share * total / (shards * block))).drop("weight")
    given = F.col("quota") * shards * block
    stands = (F.abs(given - F.col("target")) <= NEAR * F.col("target")) & (given <= max_passes * F.col("source_size"))
    quotas = quotas.withColumn("wanted", F.when(stands, given).otherwise(F.round("target").cast("long")))
    quotas = quotas.withColumn("quota", F.least("quota", F.floor(F.col("wanted") / (shards * block))))
    rest = F.col("wanted") - F.col("quota") * shards * block
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    quotas = quotas.withColumns({"rest_start": F.sum(rest).over(upto) - rest, "part": F.greatest(F.lit(1), F.ceil(F.sum(rest).over(Window.partitionBy()) / shards))})
    quotas = stage(quotas.withColumnRenamed("source", "name"), "quotas")

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "slice", "slice_start", "source_size", "target", "wanted", "quota", "rest_start", "part", F.col("source").alias("name"))
    rows = sizes.join(placed.withColumnRenamed("slice", "slice_no"), F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("slice_no")))
    inside = Window.partitionBy("source_no", "slice").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.col("slice_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    start, end = F.col("start"), F.col("start") + F.col("size")
    full_blocks = F.floor(F.col("source_size") / block)
    in_quotas = F.col("quota") * shards * block

    def runs_of(number: Column) -> Column:
        """The document's words in a block, with their place in the source's line for each time round."""
        first, last = F.greatest(start, number * block), F.least(end, (number + 1) * block)
        drawn = F.pmod(number * F.lit(_PRIME) + F.abs(F.hash(F.lit(seed), "source_no")), F.greatest(full_blocks, F.lit(1)))
        # The short block at the end of a source stays last, so that all others begin at whole blocks.
        place = F.when(number < full_blocks, drawn).otherwise(number) * block + first - number * block
        turns = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda turn: place + turn * F.col("source_size"))
        return F.transform(turns, lambda low: F.struct((first - start).alias("first_word"), low.alias("low"), F.least(low + last - first, F.col("wanted")).alias("high")))

    def part_at(place: Column) -> Column:
        """The part of the line that holds a place: one per shard for the quotas, then one per shard for the rests."""
        return F.when(place < in_quotas, F.floor(place / F.greatest(F.col("quota") * block, F.lit(1)))).otherwise(shards + F.floor((place - in_quotas + F.col("rest_start")) / F.col("part")))

    def part_start(part: Column) -> Column:
        return F.when(part < shards, part * F.col("quota") * block).otherwise(in_quotas + F.greatest((part - shards) * F.col("part") - F.col("rest_start"), F.lit(0)))

    def pieces_of(run: Column) -> Column:
        """The run, cut where one shard's part of the line ends."""

        def piece(part: Column) -> Column:
            low, high = F.greatest(run["low"], part_start(part)), F.least(run["high"], part_start(part + 1))
            return F.struct((part % shards).cast("int").alias("shard"), (run["first_word"] + low - run["low"]).alias("first_word"), (high - low).alias("n_words"))

        return F.transform(F.sequence(part_at(run["low"]), part_at(run["high"] - 1)), piece)

    runs = F.flatten(F.transform(F.sequence(F.floor(start / block), F.floor((end - 1) / block)), runs_of))
    pieces = F.flatten(F.transform(F.filter(runs, lambda run: run["low"] < run["high"]), pieces_of))
    pieces = F.when(F.col("size") > 0, F.filter(pieces, lambda piece: piece["n_words"] > 0)).otherwise(F.array())
    rows = rows.select("id", "size", "source", "source_size", "target", pieces.alias("pieces"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])
    return rows.select("id", "size", "source", "source_size", "target", taken.alias("taken"), "pieces")
