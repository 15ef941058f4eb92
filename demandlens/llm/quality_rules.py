"""Quality rules whose thresholds keep the share of wrongly rejected documents in bounds.

Every text is measured, and a rule rejects it when a measure reaches a cutoff.
Cutoffs are set per stratum, such as a language, from documents labelled good
or bad. A cutoff may only be used if an exact binomial test on the good ones
shows, with high confidence, that it rejects few of them.

The tests of one measure start at the highest cutoff and go down until one
fails, so that all cutoffs above stay proven together. The confidence is
shared among the measures and strata. It holds for all cutoffs at once, so the
one to use may be picked freely among the proven ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import stage

# Most good documents of a stratum that the rules together may reject, and the risk that they reject more.
FALSE_REJECTIONS = 0.02
RISK = 0.05
# How many rightly rejected documents make up for a wrongly rejected one.
GOOD_WEIGHT = 10

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")

# Measures by name: what is counted, and in relation to what.
MEASURES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Cutoff c of a measure is 2 ** (c / STEPS - 10), from about a thousandth to 4.
STEPS = 8
HIGHEST = 12 * STEPS


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = codes[: len(codes) - window + 1]
    for i in range(1, window):
        following = codes[i : len(codes) - window + 1 + i]
        if int(runs.max() + 1) * len(numbers) >= 2**63:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(numbers) + following
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = times[place] > 1
    covered = np.zeros(len(codes), bool)
    for i in range(window):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def count(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text, words being runs of anything but ASCII white space."""
    data = (text or "").encode()

    def of(some: bytes) -> int:
        return len(data) - len(data.translate(None, some))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(data) - of(_CONTINUATION) - of(_SPACES)
    return len(words), word_chars, of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), len(lines), of(_CAPITALS), data.count(b"!")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [count(text.as_py()) for text in batch.column(2)]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * len(COUNTS)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["id", "stratum", *COUNTS])


def _level(measure: str) -> Column:
    """The highest cutoff that a measure reaches; -1 below all."""
    counted, whole = MEASURES[measure]
    share = F.col(counted) / F.nullif(whole, F.lit(0))
    level = F.floor((F.log2(share) + 10) * STEPS)
    return F.when(share > 0, F.greatest(F.least(level, F.lit(HIGHEST)), F.lit(-1))).otherwise(-1).cast("int")


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """``(id, stratum, COUNTS...)`` of every document; a null text counts as empty."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(stratum_column).cast("string").alias("stratum"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_measure, f"id {texts.schema['id'].dataType.simpleString()}, stratum string, {', '.join(f'{c} long' for c in COUNTS)}")


def at_most(k: int, n: int, p: float) -> float:
    """Exact probability of k or fewer hits in n tries with chance p each."""
    def log_term(i: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)

    return 1.0 if k >= n else min(1.0, math.fsum(math.exp(log_term(i)) for i in range(k + 1)))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, risk: float) -> int | None:
    """The best proven cutoff, given how many good and bad documents have each level (-1 first).

    ``None`` if no proven cutoff rejects enough bad documents for the good ones it costs.
    """
    rejected_good, rejected_bad = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    best, most = None, 0
    for place in range(len(good) - 1, 0, -1):
        # Past the expected number of hits, the probability is far above any risk.
        if rejected_good[place] > allowed * good.sum() or at_most(int(rejected_good[place]), int(good.sum()), allowed) > risk:
            break
        gain = rejected_bad[place] - GOOD_WEIGHT * rejected_good[place]
        if gain > most:
            best, most = place - 1, gain
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, risk: float = RISK) -> DataFrame:
    """Cutoffs ``(stratum, symbols, capitals, ...)`` from labels ``(id, good)``; NULL where none is proven or useful.

    Documents whose labels contradict each other count as bad. All labelled
    documents of ``measured`` take part. What reaches a task is one row per
    stratum, measure and level.
    """
    labels = labels.where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
    levels = F.array(*[F.struct(F.lit(m).alias("measure"), _level(m).alias("level")) for m in MEASURES])
    counts = measured.join(labels, "id").select("stratum", "good", F.inline(levels)).groupBy("stratum", "measure", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    counts = stage(counts, "levels")
    tests = max(counts.select("stratum").distinct().count(), 1) * len(MEASURES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_level = {side: np.bincount(rows["level"] + 1, rows[side], HIGHEST + 2).astype(np.int64) for side in ("good", "bad")}
        cutoff = choose_cutoff(by_level["good"], by_level["bad"], false_rejections / len(MEASURES), risk / tests)
        return rows[["stratum", "measure"]].head(1).assign(cutoff=pd.array([cutoff], "Int32"))

    chosen = counts.groupBy("stratum", "measure").applyInPandas(choose, "stratum string, measure string, cutoff int")
    return chosen.groupBy("stratum").agg(*[F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(m) for m in MEASURES])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``rejected_by``, the measures that reach their cutoffs, to the measured documents.

    Documents of a stratum without labelled ones are rejected by none.
    """
    limits = cutoffs.select(F.col("stratum").alias("of"), *[F.col(m).alias(f"{m}_cutoff") for m in MEASURES])
    joined = measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
    hits = F.array(*[F.when(_level(m) >= F.col(f"{m}_cutoff"), F.lit(m)) for m in MEASURES])
    return joined.select(*measured.columns, F.array_compact(hits).alias("rejected_by"))
