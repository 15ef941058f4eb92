"""Aligned tokens of a folder against comparing all tokens of every text, from their decoded bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from demandlens.llm import queries
from demandlens.llm.token_alignment import align_tokens
from demandlens.session import new_work_dir

# Made-up texts with special strings, rare white space, scripts and a character that one tokenizer changes.
ODD = [None, "", " ", "  ", "\n", "a", "a b", "x▁y", "<|endoftext|> <s></s> <0x41>", "日本語 テスト 🙂🙂", "ཀ\U00012345🙂é ཀ\n ཀ", "\x00\x01 a", "a　 b\xa0\n\n c\r\n d\te\x1cf \x1c g", "w" * 2000]
PARTS = ["a", "é", "Ü", "the", "ing", " ", " ", "\n", "\t", "  ", "\r\n", ".", ",", "7", "<|endoftext|>", "🙂", "ཀ", "　", "\x1c", "\x85", "\xa0"]


@pytest.fixture(scope="module")
def folder(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(150)]
    path = new_work_dir(spark, "alignment-test")
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk int, pairs string")
    rows.repartition(4).write.parquet(f"{path}/documents.parquet")
    return path, texts


def plain(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor):
    """All overlapping pairs and the groups of a text; empty if its bytes are lost."""
    if not text:
        return [], [], [], []
    tokens_a = a.encode(" " + text, add_special_tokens=False).ids
    tokens_b = b.encode(text)
    # A token may be half a character, so its bytes are read off the letters of the byte-level alphabet.
    alphabet = sorted(ByteLevel.alphabet())
    shown = [ord(c) for c in alphabet if ord(c) < 256]
    hidden = iter(sorted(set(range(256)) - set(shown)))
    value = {c: ord(c) if ord(c) < 256 else next(hidden) for c in alphabet}
    bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in tokens_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in tokens_b]
    if {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
        return [], [], [], []
    covered = []
    for pieces in (bytes_a, bytes_b):
        ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
        covered.append(list(zip([0, *ends], ends, strict=False)))
    links = [(i, j) for i, (s, e) in zip(tokens_a, covered[0], strict=True) for j, (t, f) in zip(tokens_b, covered[1], strict=True) if max(s, t) < min(e, f)]
    groups, start = [], 0
    for end in sorted({e for _, e in covered[0]} & {e for _, e in covered[1]}):
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(t, c, strict=True) if start < e <= end) for t, c in zip((tokens_a, tokens_b), covered, strict=True)))
        start = end
    return tokens_a, tokens_b, links, groups


def expected(texts):
    files = [queries.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    found = [plain(t, a, b) for t in texts]
    count = Counter(link for _, _, links, _ in found for link in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    return {
        doc: (len(ta), len(tb), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, (ta, tb, links, groups) in enumerate(found)
    }


def test_alignment_equals_comparing_all_tokens(spark, folder):
    path, texts = folder
    want = expected(texts)
    got = queries.aligned_tokens(spark, path).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    # Many small chunks give the same counts.
    docs = spark.read.parquet(f"{path}/documents.parquet")
    files = [queries.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    small = align_tokens(docs, *files, chunk_links=50).collect()
    assert {r["id"]: tuple(r)[1:] for r in small} == want
    assert align_tokens(docs.where("false"), *files).count() == 0
    assert align_tokens(docs.where("text = ''"), *files).count() == texts.count("")
