"""WARC archives, languages, top-k search, shards, mixing and the pipeline."""

from __future__ import annotations

import heapq
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import warc
from demandlens.llm.ball_tree import exact_top_k
from demandlens.llm.language_id import fit_language_model, predict_languages
from demandlens.llm.mixing import mix_sources
from demandlens.llm.sharding import bucket_offsets, read_shards, write_shuffled_shards


def test_archives_round_trip(spark):
    pages = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2", "<p>x</p>"), (3, None, None), (4, "bad url\r\nX: y", ""), (5, "http://ä/", "ü\r\n\r\nWARC/1.1\r\n" * 50_000), (6, "", "one")]
    frame = spark.createDataFrame([(*p, "t", "u") for p in pages], "page_id long, url string, html string, type string, uri string")
    archives = warc.write_archives(frame)
    captures = warc.assemble_captures(warc.read_records(archives)).collect()
    got = {int(c["metadata"][0]["fields"]["capture-id"]): c["response"] for c in captures}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        if page_id not in (2, 4):
            assert bytes(got[page_id]["payload"]) == payload
    assert {i for i, r in got.items() if r["type"] == "revisit"} == {2, 4}
    assert got[2]["refers_to"] == got[1]["record_id"]
    assert all(len(c["requests"]) == 1 for c in captures)


def test_archives_odd_rows(spark):
    schema = "page_id long, url string, html string"
    assert warc.assemble_captures(warc.read_records(warc.write_archives(spark.createDataFrame([], schema)))).count() == 0
    repeated = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, "u", "a")], schema)
    assert warc.assemble_captures(warc.read_records(warc.write_archives(repeated))).count() == 3


def test_archives_of_repeated_and_null_ids(spark):
    pages = [(1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (3, "u", "b"), (None, "u", "c"), (None, "u", "d")]
    captures = warc.assemble_captures(warc.read_records(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")))).collect()
    assert len(captures) == 6 and all(len(c["requests"]) == len(c["metadata"]) == 1 for c in captures)
    full = {bytes(c["response"]["payload"]): c["capture"] for c in captures if c["response"]["type"] == "response"}
    assert set(full) == {b"a", b"b", b"c", b"d"}
    revisits = {(c["metadata"][0]["fields"]["capture-id"], c["response"]["refers_to"]) for c in captures if c["response"]["type"] == "revisit"}
    assert revisits == {("2", full[b"a"]), ("3", full[b"b"])}


def test_orphan_records_get_a_row(spark):
    columns = "record_id string, type string, concurrent_to string"
    records = spark.createDataFrame([("a", "response", None), ("b", "request", "a"), ("c", "metadata", "b"), ("d", "metadata", "gone"), ("e", "warcinfo", None)], columns)
    rows = {r["capture"]: r for r in warc.assemble_captures(records).collect()}
    assert set(rows) == {"a", "gone"}
    assert rows["a"]["metadata"][0]["record_id"] == "c" and rows["gone"]["response"] is None


def language_rows(n):
    """Made-up languages: words over different letters."""
    rng = random.Random(5)
    letters = {"aa": "abcdeo", "bb": "bcxyzu", "cc": "éüñaot"}
    return [(i, " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(rng.randrange(3, 60))), lang) for i in range(n) for lang in [rng.choice(list(letters))]]


def test_languages_of_held_out_texts(spark):
    rows = language_rows(600) + [(1000, None, "aa"), (1001, "12 !", "bb"), (1002, "", None), (1003, "abcd eo", None), (1004, "½ ² ٣", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    model = fit_language_model(docs.where("doc_id % 4 <> 0"))
    assert (model.weights == 0).mean() > 0.5
    got = {r["id"]: r for r in predict_languages(docs, model).collect()}
    held_out = [r for r in rows[:600] if r[0] % 4 == 0]
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in held_out]) > 0.95
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (1000, 1001, 1002, 1004))
    assert got[1003]["lang_pred"] == "aa" and all(0 <= r["score"] <= 1 for r in got.values())


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert predict_languages(docs, fit_language_model(docs)).collect()[0]["lang_pred"] == "und"
    assert predict_languages(docs.limit(0), fit_language_model(docs.limit(0))).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = {i: [float(x) for x in rng.normal(size=5).round(1)] for i in range(700)}
    odd = [(1000, None), (1100, [1.0, None, 0.0, 0.0, 0.0]), (1200, [float("nan")] * 5), (1300, [float("inf")] * 5), (1400, []), (1500, [1.0, 2.0]), (1600, [1e18] * 3), (1601, [1e18] * 3)]
    frame = spark.createDataFrame([(i, v, 3) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in exact_top_k(frame, F.col("vec_id") % 100 == 0, k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in range(0, 700, 100):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        assert got.pop(q) == {rank: (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert got == {1600: {1: (1601, 2**63 - 1)}}
    assert exact_top_k(frame.limit(0), F.lit(True), k=3).count() == 0


def doc_frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "z") for r in rows], "doc_id long, text string, source string, shard int, slot int, record string")


def test_shards_hold_every_row_once(spark):
    rows = [(i, "t" * (i % 50), "s") for i in range(900)] + [(5, "again", "s"), (5, "again", "s"), (None, None, None), (901, "x" * 200_000, "s")]
    frame = doc_frame(spark, rows)

    def places(shards, **options):
        written = read_shards(spark, write_shuffled_shards(frame, shards, **options))
        return written.join(bucket_offsets(written), "bucket").select("shard", (F.col("offset") + F.col("position")).alias("slot"), "record.*").select("doc_id", "text", "source").collect(), [
            (r["shard"], r["slot"], r["id"]) for r in written.join(bucket_offsets(written), "bucket").select("shard", (F.col("offset") + F.col("position")).alias("slot"), F.col("record.doc_id").alias("id")).collect()
        ]

    kept, four = places(4, bucket_bytes=20_000)
    assert sorted(map(repr, kept)) == sorted(map(repr, frame.select("doc_id", "text", "source").collect()))
    for shard in range(4):
        slots = sorted((slot, i or 0) for s, slot, i in four if s == shard)
        assert [s for s, _ in slots] == list(range(len(slots))) and 150 < len(slots) < 300
        assert [i for _, i in slots] != sorted(i for _, i in slots)
    assert sorted(map(repr, places(4, bucket_bytes=20_000)[1])) == sorted(map(repr, four))
    before = {i: s for s, _, i in four}
    assert all(s == before[i] or s == 4 for s, _, i in places(5)[1])


def test_shards_of_an_empty_table(spark):
    path = write_shuffled_shards(doc_frame(spark, []), 3)
    assert os.path.isdir(path.removeprefix("file:"))


def expected_targets(sizes, weights, total):
    full = set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[x] for x in sizes if x not in full) for s in sizes if s not in full}
        over = {s for s, t in share.items() if t > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else share[s] for s in sizes}
        full |= over


def quota_words(targets, total, shards=8, blocks_per_shard=4096):
    """Words of whole blocks per source when each block goes to the source with the highest quotient, one after the other."""
    block = max(1, math.ceil(int(total) / (shards * blocks_per_shard)))
    names = sorted(targets, key=lambda name: (name is None, name))
    line = [(-targets[name], place, 0) for place, name in enumerate(names)]
    heapq.heapify(line)
    seats = Counter()
    for _ in range(round(total / (shards * block))):
        _, place, k = line[0]
        seats[names[place]] += 1
        heapq.heapreplace(line, (-targets[names[place]] / (2 * k + 3), place, k + 1))
    return {name: seats[name] * shards * block for name in names}


def test_large_sources_give_their_quotas(spark):
    """The words taken are those of the highest quotients, which rounding the targets down or to the nearest block would miss."""
    rows = [(i, "w " * 400, "abcdefg"[min(i * i // 20_000, 6)]) for i in range(420)]
    mixed = mix_sources(doc_frame(spark, rows), F.col("source_no") % 3 + 1, blocks_per_shard=310).collect()
    taken, targets, sizes = Counter(), {}, {}
    for r in mixed:
        taken[r["source"]] += r["taken"]
        targets[r["source"]], sizes[r["source"]] = r["target"], r["source_size"]
    quotas = quota_words(targets, 1.5 * 400 * len(rows), blocks_per_shard=310)
    block = 8 * math.ceil(600 * len(rows) / (8 * 310))
    standing = [s for s in quotas if abs(quotas[s] - targets[s]) <= 0.01 * targets[s] and quotas[s] <= 2 * sizes[s]]
    assert len(standing) >= 3
    assert all(taken[s] == quotas[s] for s in standing)
    assert any(quotas[s] != targets[s] // block * block for s in standing)


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    names = ["a", "b", "c", "d", None]
    rows = [(i, "w " * rng.randrange(200), names[min(int(rng.expovariate(0.8)), 4)]) for i in range(1500)] + [(5000, None, "a"), (5001, "", "b"), (5002, "w " * 30_000, "c")]
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1), F.lit(5), F.lit(2)), F.col("source_no"))
    mixed = mix_sources(doc_frame(spark, rows), weight).collect()
    assert len(mixed) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in names}
    targets = expected_targets(sizes, dict(zip(names, (5, 2, 1, 5, 2), strict=True)), 1.5 * sum(sizes.values()))
    for source in names:
        own = [r for r in mixed if r["source"] == source]
        assert own[0]["source_size"] == sizes[source]
        assert own[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in own) == pytest.approx(targets[source], rel=0.01, abs=50)
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert all(0 <= p["shard"] < 8 and p["first_word"] + p["n_words"] <= r["size"] for p in r["pieces"])
    assert sorted(map(repr, mixed)) == sorted(map(repr, mix_sources(doc_frame(spark, rows), weight).collect()))


def test_mix_gives_small_sources_their_targets(spark):
    """One source of 0.001% of all words, and more sources than a shard has blocks."""
    texts = [("large", "w " * 1000)] * 200 + [("tiny", "w w")] + [(f"small{n}", "w w w") for n in range(5000)]
    rows = [(i, text, source) for i, (source, text) in enumerate(texts)]
    mixed = mix_sources(doc_frame(spark, rows), F.lit(1)).collect()
    taken, targets, shards = Counter(), {}, Counter()
    for r in mixed:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        times = Counter(w for p in r["pieces"] for w in range(p["first_word"], p["first_word"] + p["n_words"]))
        assert all(0 <= w < r["size"] and n <= 2 for w, n in times.items())
        for p in r["pieces"]:
            shards[p["shard"]] += p["n_words"]
    assert targets["tiny"] == 4 and targets["small7"] == 6
    assert all(abs(taken[source] - target) <= 0.5 for source, target in targets.items())
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 8


def test_mix_of_nothing(spark):
    assert mix_sources(doc_frame(spark, []), F.lit(1)).count() == 0
    assert mix_sources(doc_frame(spark, [(1, None, None)]), F.lit(1)).collect()[0]["taken"] == 0


def test_unlabelled_documents_pass_the_language_stage(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "abc def", None), (2, "ü", None), (3, "12 !", None), (4, "", None), (5, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_pipeline_keeps_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for rows in (docs, docs.limit(0), docs.withColumns({"text": F.lit(None).cast("string"), "doc_id": F.lit(None).cast("long")})):
        for _, function in corpus_pipeline.STAGES[:-1]:
            assert function(spark, rows, small_dir).columns == docs.columns
    assert corpus_pipeline.run(spark, small_dir).count() > 0
