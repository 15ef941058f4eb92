"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last return documents with the columns they came with; the last one
returns what the token files hold. Rows that repeat a doc_id stay or go
together, and rows with a null doc_id stay until the last stage, whose files
need an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import decontamination, language_id, minhash_dedup, mixing, queries, token_store
from demandlens.llm.storage import stage

# A language score below this means that the text is in none of the known languages.
LEAST_SCORE = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the distinct ``ids``.

    The ids grow with the documents, so they are merged at every size and never broadcast.
    """
    return docs.join(ids.toDF("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labels know.

    Without any label no language is known, and only documents without letters are dropped.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language_of(model)("text")["score"] >= LEAST_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    found = minhash_dedup.near_duplicates(docs)
    return _without(docs, found.where("id <> component").select("id").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.select("id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents, some of them twice, so that sources come near their target weights.

    A document is taken as often as the block that holds its middle word.
    """
    mix = mixing.mix_sources(docs, queries.repeating_weights(F.col("source_no")))
    middle = F.floor(F.col("size") / 2)
    copies = F.size(F.filter("pieces", lambda p: (p["first_word"] <= middle) & (middle < p["first_word"] + p["n_words"])))
    taken = mix.select(F.col("id").alias("taken_id"), copies.alias("copies")).groupBy("taken_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id")).join(taken.hint("merge"), F.col("row_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files and report what these hold."""
    return token_store.read_token_digests(token_store.write_tokens(docs, queries.tokenizer_path(), queries.END_OF_DOCUMENT))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
