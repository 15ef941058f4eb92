"""Token ids, counts and Elias-Fano coding against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandlens.llm import word_tokenizer
from demandlens.llm.elias_fano import EliasFano, encode
from demandlens.llm.token_counts import Transducer, compose, count_tokens, prefix_scan, state_map
from demandlens.llm.token_store import TokenFile, read_token_digests, write_tokens

# Made-up texts with special strings, rare white space, marks and scripts.
ODD = [None, "", " ", "a", "The quick, brown FOX's tail.", "<|endoftext|>", "x<|startoftext|>y <|ENDOFTEXT|>", "é ́x ÉCOLE, Straße. ΣΑΣ", "a b c\x1cd\x85e", "日本語 テスト 🙂🙂 12345", "it's we'll I'D", "...,,, a.b.c,", "\x00\x01", "ﬁ Å İ ñ.", "w" * 3000]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 5) for i, t in texts], "doc_id long, text string, row string, chunk int")


def texts():
    rng = random.Random(4)
    made = ["".join(rng.choice(["a", "é", "Ü", "the", " ", "\n", "\t ", ".", ",", "'s", "7", "<|endoftext|>"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    return list(enumerate(ODD + made + [" ".join(made) * 40]))


def test_token_files(spark, path):
    library = Tokenizer.from_file(path)
    files = write_tokens(frame(spark, reversed(texts())), path, end_id=1, ids_per_file=5000)
    got = {r["doc_id"]: r for r in read_token_digests(files).collect()}
    start = 0
    for i, text in texts():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:80]
        start += len(ids)
    assert len(got) == len(texts())
    last = files.orderBy("start").collect()[-1]
    file = TokenFile(last["uri"])
    assert file.doc_id(len(file) - 1) == len(texts()) - 1
    assert list(file.tokens(len(file) - 1)) == list(ids)


def test_token_files_odd_rows(spark, path):
    assert read_token_digests(write_tokens(frame(spark, []), path, 1)).count() == 0
    rows = read_token_digests(write_tokens(frame(spark, [(3, "a"), (3, "a b"), (None, "c"), (-2, None)]), path, 1)).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == [(-2, 1), (3, 2), (3, 3)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("chunk_chars", [7, 1 << 18])
def test_token_counts(spark, path, name, chunk_chars):
    path = os.path.join(os.path.dirname(path), name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    own = texts()[:40]
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(frame(spark, own), path, chunk_chars=chunk_chars).collect()}
    assert got == {i: (len((t or "").encode()), count(t or "")) for i, t in own}


def test_token_counts_empty_table(spark, path):
    assert count_tokens(frame(spark, []), path).count() == 0


def test_state_maps_compose_in_any_grouping(path):
    transducer = Transducer(path)
    text = b"one two  three" + b"x" * 20 + b" four\n"
    maps = [state_map(text[i : i + 5], transducer) for i in range(0, len(text), 5)]
    scanned = prefix_scan(maps, transducer)
    state = maps[0]
    for i, expected in enumerate(scanned):
        if i:
            state = compose(state, maps[i], transducer)
        assert state == expected
        assert state == state_map(text[: 5 * (i + 1)], transducer)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(10_000)), [0, 1, 2**40], [i * i for i in range(9000)]])
def test_elias_fano(values):
    data = encode(np.array(values, np.int64))
    coded = EliasFano(data)
    assert coded.all().tolist() == values
    for i in range(0, len(values), 97):
        assert coded[i] == values[i]
    assert len(data) < 40 + len(values) * 8 or len(values) < 10


def test_kept_words_stay_within_their_bytes(path, monkeypatch):
    """Long runs without white space count as words, and don't fill the memory."""
    monkeypatch.setattr(word_tokenizer, "KEPT_BYTES", 10_000)
    words = word_tokenizer.WordIds(word_tokenizer.WordTokenizer(path))
    library = Tokenizer.from_file(path)
    for n in range(30):
        text = f"日本語{n}" * 100 + " the end"
        assert words.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids
        assert sum(map(len, words._numbers)) <= 10_000 + len(text.encode())
