"""Near duplicates, repeated passages and benchmark leaks against plain recomputation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from demandlens.llm import minhash_dedup
from demandlens.llm.components import connected_components
from demandlens.llm.decontamination import find_benchmark_passages
from demandlens.llm.line_dedup import remove_repeated_passages
from demandlens.llm.minhash_dedup import near_duplicates
from demandlens.llm.storage import stage

SCHEMA = "doc_id long, text string, component string, band int, low int"


def frame(spark, texts):
    """Documents with extra columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA)


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]


def expected_components(texts, k):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + k]) for j in range(max(len(w) - k, 0) + 1)} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "two words"), (4, "TWO  words"), (5, "two words more")]
    for base in range(12):
        own = words(rng, rng.choice((30, 120, 400)))
        for _ in range(8):
            copy = list(own)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(10**6))
            texts.append((len(texts), " ".join(copy)))
    texts += [(len(texts), "long " + " ".join(words(rng, 60_000)))]
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == expected_components(texts, 5)


def test_near_duplicates_odd_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = near_duplicates(frame(spark, [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f")])).collect()
    assert sorted((r["id"] or 0, r["component"] or 0) for r in rows) == [(0, 0), (7, 7), (7, 7), (9, 7)]


def test_rows_that_repeat_an_id_are_stored_once(spark, monkeypatch):
    """Equal rows of one id give one shingle set and one link, and every text of an id counts."""
    stored = {}

    def counted(df, name):
        stored[name] = stage(df, name)
        return stored[name]

    monkeypatch.setattr(minhash_dedup, "stage", counted)
    text, other = (" ".join(f"{c}{i}" for i in range(100)) for c in "xy")
    texts = [(7, text)] * 200 + [(8, text + " more"), (7, other), (9, other + " more"), (10, "something else entirely is here")]
    rows = near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {(r["id"], r["component"]) for r in rows} == {(7, 7), (8, 7), (9, 7), (10, 10)}
    assert stored["sets"].count() == 4 and stored["confirmed"].count() == 2


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (2, 1)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}


def expected_passages(texts):
    """Texts without later occurrences of three filled lines in a row."""
    seen, out = set(), {}
    for i, text in sorted((x for x in texts if x[1] is not None), key=lambda x: x[0]):
        lines = text.split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for a, b, c in zip(filled, filled[1:], filled[2:], strict=False):
            window = tuple(lines[n].strip(" ") for n in (a, b, c))
            if window in seen:
                gone |= set(range(a, c + 1))
            seen.add(window)
        out[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_repeated_passages(spark):
    rng = random.Random(2)
    texts = [(1, None), (2, ""), (3, "a\nb"), (4, "a\nb"), (5, "\n\n\n"), (6, "s\n" * 9)]
    texts += [(10 + n, "\n".join(rng.choice(["", " ", *"pqrst"]) for _ in range(rng.randrange(40)))) for n in range(40)]
    texts += [(99, "\n".join(f"line {i % 4000}" for i in range(12_000)))]
    got = {r["id"]: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert len(got) == len(texts) and got[1]["text"] is None
    want = expected_passages(texts)
    assert {i: r["text"] for i, r in got.items() if i != 1} == want
    for i, text in texts:
        if text and want[i]:
            assert got[i]["removed_lines"] == len(text.split("\n")) - len(want[i].split("\n"))
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_repeated_passages_of_repeated_rows(spark):
    rows = remove_repeated_passages(frame(spark, [(1, "a\nb\nc"), (1, "a\nb\nc"), (1, "x\na\nb\nc"), (None, "u\nv\nw"), (3, "u\nv\nw")])).collect()
    assert len(rows) == 5
    assert sorted(r["text"] for r in rows if r["id"] == 3) == [""]


def test_repeated_passages_inside_lines(spark):
    """Passages of 51 and more words, in one line or broken elsewhere, are found and the rest stays."""
    rng = random.Random(4)
    passages = [[f"p{n}w{i}" for i in range(51 + 7 * n)] for n in range(12)]
    texts = [(n, " ".join(p)) for n, p in enumerate(passages)]
    for n in range(60):
        own = [f"own{n}w{i}" for i in range(rng.randrange(80))]
        at = rng.randrange(len(own) + 1)
        text = own[:at] + passages[n % 12] + own[at:]
        texts.append((100 + n, "".join(w + (rng.choice((" ", " ", "\n")) if n % 3 == 0 else " ") for w in text)))
    got = {r["id"]: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    for i, text in texts:
        left = got[i]["text"].split()
        if i < 100:
            assert got[i]["text"] == text
            continue
        assert [w for w in left if w[0] == "o"] == [w for w in text.split() if w[0] == "o"]
        assert sum(w[0] == "p" for w in left) <= 50 and len(left) <= len(text.split()) - 26
        assert got[i]["n_lines"] == text.count("\n") + 1 and 0 <= got[i]["removed_lines"] <= got[i]["n_lines"]


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    items = [(n, " ".join(words(rng, rng.randrange(15, 70)))) for n in range(30)] + [(30, None), (31, ""), (32, "Tiny item")]
    texts, want = [(0, None), (1, ""), (2, "tiny ITEM"), (3, "a tiny item inside")], {(2, 32)}
    for n in range(60):
        body = words(rng, rng.randrange(5, 300))
        if n % 2:
            item = rng.randrange(30)
            passage = items[item][1].upper().split()
            if n % 4 == 1 and len(passage) > 50:
                passage[0] = "changed"
            at = rng.randrange(len(body))
            body[at:at] = passage
            want.add((len(texts), item))
        texts.append((len(texts), " \n".join(body)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(frame(spark, texts), benchmark)
    rows = found.collect()
    assert {(r["id"], r["item_id"]) for r in rows} == want and len(rows) == len(want)
    assert all(0.8 <= r["similarity"] <= 1 for r in rows)
    assert find_benchmark_passages(frame(spark, texts), benchmark.where(F.lit(False))).count() == 0
    assert find_benchmark_passages(frame(spark, []), benchmark).count() == 0
