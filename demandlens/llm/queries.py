"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and runs over whole tables. Column
names are those of the report each job delivers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import ball_tree, decontamination, language_id, line_dedup, minhash_dedup, mixing, quality_rules, sharding, token_alignment, token_counts, token_store, vector_coding, warc
from demandlens.llm.storage import stage

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeating_weights(source_no: Column) -> Column:
    """5, 2, 1, and again from the start, by the place of a source."""
    place = F.pmod(source_no - 1, F.lit(3))
    return F.when(place == 0, 5).when(place == 1, 2).otherwise(1)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and report each page's capture."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"))
    captures = warc.assemble_captures(stage(warc.read_records(archives, with_payload=False), "records"))
    page_id = F.col("metadata")[0]["fields"]["capture-id"].cast("long")
    response = F.col("response")
    pages = captures.select("capture", page_id.alias("page_id"), response["payload_bytes"].alias("payload_bytes"), response["payload_digest"].alias("payload_digest"), response["type"].alias("record_type"), response["refers_to"].alias("refers"))
    pages = stage(pages, "captures")
    full = pages.where("record_type = 'response'").select(F.col("capture").alias("refers"), F.col("page_id").alias("refers_to")).distinct()
    return pages.join(full, "refers", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of all documents without passages that occurred before."""
    return line_dedup.remove_repeated_passages(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.predict_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles, and the one to keep."""
    found = minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), words_per_shingle=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and report what the files hold."""
    files = token_store.write_tokens(_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT)
    return token_store.read_token_digests(files)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a model's context."""
    found = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path())
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    found = ball_tree.exact_top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.withColumnRenamed("id", "vec_id")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards and report each one's place."""
    shards, seed = 8, 0
    path = sharding.write_shuffled_shards(_table(spark, data_dir, "documents"), shards, seed=seed)
    rows = sharding.read_shards(spark, path)
    text = F.coalesce(F.col("record.text"), F.lit("")).cast("binary")
    placed = rows.select("bucket", F.col("record.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "position")
    placed = placed.join(sharding.bucket_offsets(rows), "bucket")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("offset") + F.col("position")).alias("slot"), sharding.shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), repeating_weights(F.col("source_no")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "pieces")


# Shorter texts, and those with a larger share of repeated words, are rejected in any case.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to keep, by fixed rules and by thresholds proven on labelled ones."""
    measured = stage(quality_rules.measure_texts(_table(spark, data_dir, "documents")), "measured-texts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured.where(~failed), labels))
    kept = ~failed & (F.size("rejected_by") == 0)
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(F.col("id").alias("doc_id"), *base, failed.alias("base_failed"), kept.alias("kept"), "rejected_by")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed codes of all embeddings, with their errors and those of all vectors of the same label."""
    coded, codebooks = vector_coding.compress_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    coded = stage(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(errors, F.col("label").eqNullSafe(F.col("of")), "left")
    return rows.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_coding.codebook_digest(codebooks)).alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of tokens are."""
    found = token_alignment.align_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
