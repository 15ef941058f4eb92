"""Near-duplicate documents by MinHash, banding and connected components.

The steps, each a Spark stage over all documents:

1. Hash every word sequence (shingle) of a text, and keep the minimum of many
   universal hash functions over the set. Runs of minima form bands.
2. Documents with equal sets form one class, represented by one of its rows
   and named by its smallest id.
3. Classes that share a band are candidates. Every one is compared with the
   leader of its bucket, then, where a bucket still holds several components,
   with those of other components.
4. A candidate pair must have similar signatures and odd sketches, and then
   enough common shingles in the two full sets.
5. Alternating large-star and small-star passes turn links into components.

With 40 bands of 6 minima, a pair at similarity 0.8 shares no band with a
probability of 5 in a million, a pair at 0.9 practically never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from demandlens.llm.components import connected_components
from demandlens.llm.storage import stage

BANDS, ROWS = 40, 6
# Two sets at similarity 0.8 differ in a tenth of the 240 signature bits, 24
# on average with a deviation of 4.6; 60 differing bits are 7 deviations off.
MAX_DIFFERENT_BITS = 60
ODD_BITS = 1024
_COLUMNS_AT_ONCE = 2048


def shingle_set(text: bytes | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word sequences of a UTF-8 text.

    Words are separated by ASCII white space; A-Z count as a-z. A text with
    fewer words than a shingle takes is one shingle; without words the set
    is empty.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(words_per_shingle, len(words))
    count = len(words) - length + 1
    mixed = np.full(count, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _hash_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2017)
    factors = rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
    return factors[:, None], offsets[:, None], rng.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash function over a non-empty set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(folded), _COLUMNS_AT_ONCE):
        values = factors * folded[i : i + _COLUMNS_AT_ONCE]
        values += offsets
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _band_keys(least: np.ndarray, weights: np.ndarray) -> np.ndarray:
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _signature_bits(least: np.ndarray) -> np.ndarray:
    bits = np.zeros(256, np.uint8)
    bits[: len(least)] = (least >> np.uint32(3)) & np.uint32(1)
    return np.packbits(bits).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the number of shingles that fall on each of 1,024 bits.

    Common shingles cancel out when two sketches are compared, so they differ
    in at most as many bits as there are shingles in only one of the sets.
    """
    return np.packbits(np.bincount((shingles & np.uint64(ODD_BITS - 1)).astype(np.int64), minlength=ODD_BITS) % 2 == 1).view(np.int64)


def _features(words_per_shingle: int):
    """A ``mapInArrow`` function from (id, text, text key) to these keys, set size, set key, bands and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets, weights = _hash_functions()
        for batch in batches:
            sizes, keys, bands, bits = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(shingles))
                if len(shingles):
                    least = minima(shingles, factors, offsets)
                    keys.append(xxh3_128_digest(shingles.tobytes()))
                    bands.append(_band_keys(least, weights))
                    bits.append(_signature_bits(least))
                else:
                    keys.append(None)
                    bands.append(None)
                    bits.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["id", "text_key", "n_shingles", "set_key", "bands", "bits"],
            )

    return run


def _full_sets(words_per_shingle: int):
    """A ``mapInArrow`` function from (class, first, text, bits) to the full set and its odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_per_shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, sets), pa.int64()), batch.column(3), *(pa.array(x, pa.list_(pa.int64())) for x in (map(odd_sketch, sets), (s.view(np.int64) for s in sets)))],
                names=["class", "first", "n", "bits", "odd", "shingles"],
            )

    return run


def common_shingles(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _similar(percent: int):
    """A ``mapInArrow`` function that keeps (a, b) where the full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                both = common_shingles(a, b)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _different_bits(name: str, longs: int) -> Column:
    return sum((F.bit_count(F.col(f"{name}_a")[i].bitwiseXOR(F.col(f"{name}_b")[i])) for i in range(longs)), F.lit(0))


def _likely(percent: int) -> Column:
    """Whether the signatures of a and b are similar and their odd sketches allow enough similarity.

    Sets of sizes n_a and n_b with d elements in only one of them have the
    similarity (n_a + n_b - d) / (n_a + n_b + d), and their odd sketches never
    differ in more than d bits.
    """
    possible = (100 + percent) * _different_bits("odd", ODD_BITS // 64) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return possible & (_different_bits("bits", 4) <= MAX_DIFFERENT_BITS)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The smallest ids of those pairs of classes (a, b) whose signatures and full sets are similar enough."""
    left, right = (sets.select(F.col("class").alias(i), *(F.col(c).alias(f"{c}_{i}") for c in ("first", "n", "bits", "odd", "shingles"))) for i in "ab")
    likely = pairs.join(left, "a").join(right, "b").where(_likely(percent))
    schema = T.StructType([T.StructField(i, sets.schema["first"].dataType) for i in "ab"])
    return likely.select("first_a", "first_b", "shingles_a", "shingles_b").toDF("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar(percent), schema)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(id, n_shingles, component)`` per document.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their shingle sets; a component is named by the smallest id that can be
    reached over links. A document without words has an empty set and is its
    own component. Null texts count as empty. Rows that repeat an id are one
    document as far as links go, and each gets its row. A null id takes part
    in nothing and gets a null component. Other columns are ignored.
    """
    text = F.col(text_column).cast("binary")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    id_type = texts.schema["id"].dataType
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("id", id_type), T.StructField("text_key", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()), T.StructField("bands", longs), T.StructField("bits", longs)])
    features = stage(texts.mapInArrow(_features(words_per_shingle), schema).withColumn("row", F.monotonically_increasing_id()), "minhash")

    filled = features.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    classes = stage(filled.groupBy("set_key").agg(F.min("row").alias("class"), F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    copies = filled.select("id", "set_key").join(classes.where("copies > 1"), "set_key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    banded = filled.withColumnRenamed("row", "class").join(classes.select("class"), "class", "left_semi").select("class", F.explode("bands").alias("band"))
    leaders = stage(banded.groupBy("band").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader <> last").select("band", "leader"), "buckets")
    shared = stage(banded.join(leaders, "band"), "shared")

    members = shared.select("class").distinct().join(classes.select("class", "first"), "class")
    wanted = features.select(F.col("row").alias("class"), "id", "text_key", "bits").join(members, "class")
    sets_schema = T.StructType([T.StructField("class", T.LongType()), T.StructField("first", id_type), T.StructField("n", T.LongType()), T.StructField("bits", longs), T.StructField("odd", longs), T.StructField("shingles", longs)])
    # Equal rows bring the text of their class more than once.
    found_texts = texts.join(wanted, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    sets = stage(found_texts.select("class", "first", "text", "bits").mapInArrow(_full_sets(words_per_shingle), sets_schema), "sets")

    starred = shared.where("class <> leader").select(F.col("class").alias("a"), F.col("leader").alias("b")).distinct()
    links = stage(copies.union(_confirmed(starred, sets, percent)), "confirmed")
    found = connected_components(links)
    across = stage(_across_components(shared, found, sets, percent), "across")
    found = connected_components(found.union(_confirmed(across, sets, percent)))
    return features.select("id", "n_shingles").join(found, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _across_components(shared: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of one bucket that lie in different components and were not compared yet."""
    known = sets.drop("shingles").join(found, F.col("first") == F.col("id"), "left").withColumn("component", F.coalesce("component", "first"))
    known = stage(known.select("class", "component", "n", "bits", "odd"), "known")
    placed = shared.where("class <> leader").join(known.select("class", "component"), "class")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = shared.where("class <> leader").join(mixed.select("band"), "band").join(known, "class")
    rest = stage(rest.select("band", "class", "component", "n", "bits", "odd"), "mixed")
    one, two = (rest.select(F.col("band").alias(f"band_{i}"), F.col("class").alias(i), *(F.col(c).alias(f"{c}_{i}") for c in ("component", "n", "bits", "odd"))) for i in "ab")
    pairs = one.join(two, (F.col("band_a") == F.col("band_b")) & (F.col("a") > F.col("b")) & (F.col("component_a") != F.col("component_b")) & _likely(percent))
    return pairs.select("a", "b").distinct()
