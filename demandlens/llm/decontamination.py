"""Search for benchmark items inside documents by SimHash over item-sized windows.

A window is as long as an item and starts where the item would start, given
one common five-word shingle; windows without any common shingle have
similarity 0 and are never formed. Its SimHash fingerprint is looked up in an
index of the items' fingerprints. The index splits 64 bits into five blocks
and lists every value within three flipped bits of a block, so it returns all
items within 19 bits: of 19 differing bits, some block has at most three.
Candidates are verified by exact similarity of their shingles, weighted by
how often each occurs. Only built-in functions run.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import stage

WORDS_PER_SHINGLE = 5
RADIUS = 19
# Bit ranges of the fingerprint's blocks: (first bit, number of bits).
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
FLIPS = RADIUS // len(BLOCKS)


def _shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``hashes`` of every five consecutive lower-case words, in order.

    A text with fewer words is one shingle; without words ``hashes`` is null.
    """
    others = [c for c in texts.columns if c != "text"]
    words = texts.select(*others, F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    last = F.greatest(F.size("words") - WORDS_PER_SHINGLE, F.lit(0))
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WORDS_PER_SHINGLE))))
    return words.select(*others, F.when(F.size("words") > 0, hashed).alias("hashes"))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over all hashes."""
    ones = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit)),
    )
    majority = F.transform(ones, lambda n: (2 * n > F.size(hashes)).cast("int"))
    digits = F.array_join(majority, "")
    high, low = (F.conv(F.substring(digits, at, 32), 2, 10).cast("long") for at in (1, 33))
    return F.shiftleft(high, 32).bitwiseOR(low)


def _block(fingerprint: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit(2**length - 1))


def _entries(number: int) -> Column:
    """The values of one block under which a fingerprint is to be found."""
    first, length = BLOCKS[number]
    flips = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(length), n)]
    value = _block(F.col("item_fingerprint"), first, length)
    return F.transform(F.lit(flips), lambda flip: F.struct(F.lit(number).alias("block"), value.bitwiseXOR(flip.cast("long")).alias("value")))


def _index(fingerprints: DataFrame) -> DataFrame:
    entries = F.concat(*(_entries(number) for number in range(len(BLOCKS))))
    return fingerprints.select("item", "item_fingerprint", F.explode(entries).alias("entry")).select("item", "item_fingerprint", "entry.*")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Passages of documents that match a benchmark item.

    Returns ``(id, item_id, first_word, n_words, similarity)``, the best
    passage for each document and item whose weighted shingle similarity
    reaches ``threshold``. Documents without a match have no row. Null and
    empty texts match nothing. An item with fewer than five words matches a
    document only if it is the whole document. Rows that repeat an id are
    searched each and reported once; null ids are reported as null. An empty
    benchmark gives an empty result. Other columns are ignored.
    """
    items = _shingles(benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))).where("hashes is not null")
    items = stage(items.groupBy("hashes").agg(F.collect_set("item_id").alias("item_ids")).select(F.xxhash64("hashes", F.size("hashes")).alias("item"), "hashes", "item_ids"), "items")
    seeds = stage(items.select(F.size("hashes").alias("length"), F.posexplode("hashes").alias("at", "hash")).distinct(), "seeds")

    # Only places and hashes meet the seeds. Texts with a common shingle are then taken up again to cut their windows.
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))
    # The outer form keeps Spark from testing the array's size in a filter that would compute it again.
    places = _shingles(keyed).select("id", "key", F.size("hashes").alias("size"), F.posexplode_outer("hashes").alias("place", "hash"))
    begin = F.greatest(F.least(F.col("place") - F.col("at"), F.col("size") - F.col("length")), F.lit(0))
    starts = places.join(seeds, "hash").select("id", "key", F.struct(begin.alias("begin"), "length").alias("start"))
    starts = stage(starts.groupBy("id", "key").agg(F.collect_set("start").alias("starts")), "starts")

    own = starts.select(F.col("id").alias("of"), F.col("key").alias("of_key"), "starts")
    held = keyed.join(own, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key"))).select("id", "starts", "text")
    cut = _shingles(held).select("id", "hashes", F.inline("starts"))
    found = cut.select("id", "begin", "length", F.slice("hashes", F.col("begin") + 1, F.col("length")).alias("hashes"))
    found = found.withColumn("window", F.xxhash64("hashes", F.size("hashes")))
    windows = stage(found.groupBy("id", "begin", "window").agg(F.first("hashes").alias("hashes")), "windows")

    distinct = windows.groupBy("window").agg(F.first("hashes").alias("hashes"))
    distinct = stage(distinct.select("window", "hashes", simhash(F.col("hashes")).alias("fingerprint")), "fingerprints")
    blocks = F.array(*(F.struct(F.lit(n).alias("block"), _block(F.col("fingerprint"), *b).alias("value")) for n, b in enumerate(BLOCKS)))
    probes = distinct.select("window", "fingerprint", F.explode(blocks).alias("probe")).select("window", "fingerprint", "probe.*")
    index = _index(items.select("item", simhash(F.col("hashes")).alias("item_fingerprint")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    candidates = stage(probes.join(index, ["block", "value"]).where(near).select("window", "item").distinct(), "candidates")

    counts = {}
    for name, table in (("window", distinct), ("item", items)):
        counts[name] = table.select(name, F.size("hashes").alias(f"{name}_length"), F.explode("hashes").alias("hash")).groupBy(name, f"{name}_length", "hash").agg(F.count("*").alias(f"{name}_count"))
    common = candidates.join(counts["window"], "window").join(counts["item"], ["item", "hash"])
    common = common.groupBy("window", "item", "window_length", "item_length").agg(F.sum(F.least("window_count", "item_count")).alias("common"))
    similarity = F.col("common") / (F.col("window_length") + F.col("item_length") - F.col("common"))
    matches = common.select("window", "item", F.col("window_length").alias("n"), similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    matches = stage(matches.join(items.select("item", "item_ids"), "item").select("window", "n", "similarity", F.explode_outer("item_ids").alias("item_id")), "matches")

    best = F.max(F.struct("similarity", (-F.col("begin")).alias("begin"), "n")).alias("best")
    hits = windows.select("id", "begin", "window").join(matches, "window").groupBy("id", "item_id").agg(best)
    return hits.select("id", "item_id", (-F.col("best.begin")).alias("first_word"), (F.col("best.n") + WORDS_PER_SHINGLE - 1).alias("n_words"), "best.similarity")
