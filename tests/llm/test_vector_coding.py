"""Vector codes and trees against comparing every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from demandlens.llm import dual_tree, queries
from demandlens.llm.vector_coding import compress_vectors
from demandlens.session import new_work_dir


@pytest.mark.parametrize(("points", "entries", "width"), [(1, 1, 3), (5, 3, 2), (1000, 16, 8), (3000, 7, 1), (4000, 200, 2)])
def test_nearest_entries(points, entries, width):
    rng = np.random.default_rng(points)
    rows = rng.integers(-60, 60, (points, width))
    book = rows[rng.integers(0, points, entries)]
    distance = ((rows[:, None] - book) ** 2).sum(axis=2)
    found = dual_tree.nearest(dual_tree.build(rows), book, each=True)
    assert (found.entry == distance.argmin(axis=1)).all()
    assert (found.counts == np.bincount(found.entry, minlength=entries)).all()
    assert all((found.sums[e] == rows[found.entry == e].sum(axis=0)).all() for e in range(entries))


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebook digest by plain arithmetic on Python's whole numbers."""
    cut = {i: [[math.floor(4096 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for i, v in sorted(vectors.items())}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut.values():
                members[near(own[p], book)].append(own[p])
            books[p] = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    codes = {i: [near(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    errors = {i: sum(distance(own[p], books[p][codes[i][p]]) for p in range(parts)) for i, own in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: "".join(f"{e:02x}" for e in code) for i, code in codes.items()}, errors, digest


def test_embeddings_of_a_folder(spark):
    rng = np.random.default_rng(11)
    usable = {int(i): rng.normal(size=16).astype(np.float32).tolist() for i in rng.permutation(120)}
    usable |= {200 + i: usable[0] for i in range(30)}
    strange = [(300, None), (301, [None] * 16), (302, [math.nan] * 16), (303, [math.inf] + [0.0] * 15), (304, []), (305, [1.0] * 8)]
    rows = [(i, v, None if i % 3 == 0 else i % 3) for i, v in usable.items()] + [(i, v, 1) for i, v in strange]
    folder = new_work_dir(spark, "embeddings-test")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    got = {r["vec_id"]: r for r in queries.vector_codes(spark, folder).collect()}
    codes, errors, digest = plain_codes(usable, 8, 16, 6)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == {i: (codes[i], errors[i]) for i in usable}
    assert {r["codebooks_sha256"] for r in got.values()} == {digest}
    for i, r in got.items():
        assert r["label_error"] == sum(e for j, e in errors.items() if j % 3 == i % 3)


def test_few_vectors_and_none(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], "x", 3)], "id long, v array<double>, label string, code int")
    codes, books = compress_vectors(one, "id", "v", "label", parts=2)
    assert [tuple(r) for r in codes.collect()] == [(1, "x", "0000", 0)]
    assert [b.tolist() for b in books] == [[[2048]], [[-2048]]]
    assert compress_vectors(one.where("false"), "id", "v", "label")[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(one, "id", "v", "label", parts=3)
