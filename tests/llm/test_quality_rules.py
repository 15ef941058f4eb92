"""Measures, proven cutoffs and the quality report against plain calculations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from demandlens.llm import quality_rules, queries
from demandlens.session import new_work_dir

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["a", "b", "c", "é", "#x", "$$", "日本", " ", " ", " ", "\n", "\n", "\t", "\x1c", "\x85", "　", "A!"]
    return [None, "", " \n ", "a", "a b c a b c", "a a a a", "x\n x\nx\n\n\nx"] + ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(80)]


def test_counts():
    for text in made_up_texts():
        assert quality_rules.count(text)[:5] == plain_counts(text)


def test_binomial_tail_is_exact():
    for n, k, p in [(10, 0, 0.3), (50, 7, 0.2), (300, 300, 0.5), (40, 39, 0.9)]:
        assert quality_rules.at_most(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_proven_cutoffs_seldom_reject_too_many():
    """Over repeated draws, the true share of good documents above the chosen cutoff exceeds the limit at most as often as allowed."""
    rng = np.random.default_rng(2)
    share = np.ones(quality_rules.HIGHEST + 2) / (quality_rules.HIGHEST + 2)
    over = 0
    for _ in range(300):
        good, bad = rng.multinomial(400, share), rng.multinomial(100_000, share)
        cutoff = quality_rules.choose_cutoff(good, bad, allowed=0.1, risk=0.1)
        over += cutoff is not None and share[cutoff + 1 :].sum() > 0.1
    assert 0 < over / 300 <= 0.13
    assert quality_rules.choose_cutoff(np.array([5, 0, 0]), np.array([0, 0, 5]), 0.1, 0.1) is None
    assert quality_rules.choose_cutoff(np.array([50, 0, 0]), np.array([0, 0, 5]), 0.1, 0.1) == 1
    assert quality_rules.choose_cutoff(np.array([50, 0, 0]), np.array([5, 0, 0]), 0.1, 0.1) is None


def test_quality_report(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = {i: t for i, t in enumerate(made_up_texts())}
    good = {1000 + i: prose(60) for i in range(2200)}
    noisy = {5000 + i: prose(60).replace(" ", " ## ") for i in range(60)}
    docs = [(i, t, "en") for i, t in (texts | good | noisy).items()] + [(9000, noisy[5000], "de"), (9001, noisy[5001], None)]
    labels = [(i, 1) for i in good] + [(i, 0) for i in list(noisy)[:30]] + [(1000, 1), (77_777, 0), (1001, None)]
    path = new_work_dir(spark, "quality-test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    got = {r["doc_id"]: r for r in queries.text_quality(spark, path).collect()}
    assert len(got) == len(docs)
    for i, text, _ in docs:
        n_words, *_, repeated = want = plain_counts(text)
        assert tuple(got[i])[1:6] == want
        assert got[i]["base_failed"] == (n_words < 50 or 2 * repeated > n_words)
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert all(got[i]["kept"] for i in good)
    assert not any(got[i]["kept"] for i in noisy)
    # No labels speak for these languages, so only the fixed rules apply.
    assert got[9000]["kept"] and got[9001]["kept"]
