"""Reports over a folder of documents against plain recomputation."""

from __future__ import annotations

import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from demandlens.llm import queries

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PASSAGE = " ".join(f"w{i}" for i in range(60))
TEXTS = {
    1: PASSAGE,
    2: PASSAGE.upper() + " more",
    3: None,
    4: "",
    5: "Two words",
    6: "two\twords",
    7: "größer als 東京\n\n<s> end",
    8: "many words again " * 900,
    9: " ".join(f"w{i}" for i in range(40)),
}
SOURCES = ["web", "books", None, "Code"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", SOURCES[i % 4], 0) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(TEXTS)
    return {r["doc_id"]: r for r in rows}


def encoded(text):
    return Tokenizer.from_file(queries.tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_near_duplicates_take_four_words(spark, folder):
    got = by_id(queries.near_duplicate_documents(spark, folder))
    for i, text in TEXTS.items():
        words = (text or "").lower().split()
        shingles = {tuple(words[j : j + 4]) for j in range(max(len(words) - 4, 0) + 1)} if words else set()
        component = {2: 1, 6: 5}.get(i, i)
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(shingles), component, component == i)


@needs_tokenizer
def test_token_counts_and_limit(spark, folder):
    got = by_id(queries.document_token_counts(spark, folder))
    for i, text in TEXTS.items():
        n = len(encoded(text))
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 2048)
    assert got[8]["over_limit"]


@needs_tokenizer
def test_token_files_hold_every_document(spark, folder):
    got, start = by_id(queries.document_token_ids(spark, folder)), 0
    for i, text in sorted(TEXTS.items()):
        ids = [*encoded(text), 1]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_shards_hold_every_document_once(spark, folder):
    got = by_id(queries.shuffled_shards(spark, folder))
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert 0 <= got[i]["shard"] < 8 and got[i]["grown_shard"] in (got[i]["shard"], 8)
    for shard in {r["shard"] for r in got.values()}:
        slots = sorted(r["slot"] for r in got.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def expected_targets(sizes):
    """Shares of 150% of all words by weights 5, 2, 1, none above twice its source's size."""
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes, key=lambda x: (x is None, x or "")))}
    targets, wanted = {}, 1.5 * sum(sizes.values())
    while len(targets) < len(sizes):
        rest = [x for x in sizes if x not in targets]
        unit = (wanted - sum(targets.values())) / sum(weights[x] for x in rest)
        full = {x: 2 * sizes[x] for x in rest if weights[x] * unit > 2 * sizes[x]}
        targets |= full or {x: weights[x] * unit for x in rest}
    return targets


def test_mix_takes_what_sources_are_to_give(spark, folder):
    got = by_id(queries.source_mix(spark, folder))
    words = {i: len((text or "").split()) for i, text in TEXTS.items()}
    sizes = {source: sum(n for i, n in words.items() if SOURCES[i % 4] == source) for source in SOURCES}
    targets = expected_targets(sizes)
    for i, row in got.items():
        source = SOURCES[i % 4]
        assert (row["size"], row["source_size"]) == (words[i], sizes[source])
        assert row["target"] == pytest.approx(targets[source]) and 0 <= row["taken"] <= 2 * words[i]
    for source, target in targets.items():
        taken = sum(row["taken"] for i, row in got.items() if SOURCES[i % 4] == source)
        # Whole blocks stand within a hundredth of the target; other sources give it to the word.
        assert abs(taken - target) <= max(0.01 * target, 0.5)
