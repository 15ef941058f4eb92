"""Token counts of texts by a compiled transducer, with long texts counted in parallel.

The tokenizer is compiled into a deterministic transducer over the words of
the corpus: from the state between words, a transition labelled with a whole
word leads back to it and emits the number of the word's tokens. Transitions
are compiled from the tokenizer library when first met.

A text is cut into chunks of equal length, wherever that falls. The state map
of a chunk says what it does to any state before it: the fragment that ends
the word before, the tokens it emits, and the fragment it leaves open. State
maps compose associatively. A prefix scan over a text's chunks gives the state
before each, so that the words cut by the borders are counted as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import stage
from demandlens.llm.word_tokenizer import KEPT_WORDS, WordTokenizer

CHUNK_CHARS = 1 << 18


class Transducer(dict):
    """Emitted tokens by word; a missing transition is compiled on first use."""

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__()
        self.tokenizer = WordTokenizer(tokenizer_path)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 4 * KEPT_WORDS:
            self.clear()
        self[word] = count = len(self.tokenizer.encode(word.decode()))
        return count

    def emitted(self, words: list[bytes]) -> int:
        return sum(map(self.__getitem__, words))


def state_map(text: bytes, transducer: Transducer) -> tuple[bytes, int | None, bytes]:
    """``(head, inner tokens, tail)`` of a chunk.

    Inside one word, there is no inner count and the chunk is its own head. A
    tokenizer that joins words treats the whole text as one word.
    """
    words = text.split()
    if not transducer.tokenizer.by_word or not text or len(words) == 1 and len(words[0]) == len(text):
        return text, None, b""
    head = words.pop(0) if not text[:1].isspace() else b""
    tail = words.pop() if words and not text[-1:].isspace() else b""
    return head, transducer.emitted(words), tail


def compose(first: tuple, second: tuple, transducer: Transducer) -> tuple[bytes, int | None, bytes]:
    """The state map of two chunks in a row."""
    if first[1] is None and second[1] is None:
        return first[0] + second[0], None, b""
    if first[1] is None:
        return first[0] + second[0], second[1], second[2]
    if second[1] is None:
        return first[0], first[1], first[2] + second[0]
    seam = first[2] + second[0]
    return first[0], first[1] + (transducer[seam] if seam else 0) + second[1], second[2]


def prefix_scan(maps: list[tuple], transducer: Transducer) -> list[tuple]:
    """The state map of every prefix of the chunks, by pairwise composition."""
    if len(maps) < 2:
        return maps
    pairs = [compose(a, b, transducer) for a, b in zip(maps[::2], maps[1::2], strict=False)]
    scanned = prefix_scan(pairs, transducer)
    return [maps[0], *(scanned[i // 2] if i % 2 else compose(scanned[i // 2 - 1], maps[i], transducer) for i in range(1, len(maps)))]


def total(state: tuple, transducer: Transducer) -> int:
    """Tokens of a text that consists of the mapped chunks alone."""
    head, inner, tail = state
    return (inner or 0) + sum(transducer[w] for w in (head, tail) if w)


def _chunk_maps(tokenizer_path: str):
    """A ``mapInArrow`` function from chunks to their state maps; texts of one chunk are counted at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(tokenizer_path)
        for batch in batches:
            counts, maps = [], []
            for chunk, chunks in zip(batch.column("chunk_text"), batch.column("chunks"), strict=True):
                state = state_map(chunk.as_py() or b"", transducer)
                alone = chunks.as_py() == 1
                counts.append(total(state, transducer) if alone else None)
                maps.append((None, None, None) if alone else state)
            heads, inner, tails = zip(*maps, strict=True) if maps else ((), (), ())
            columns = [pa.array(counts, pa.int64()), pa.array(heads, pa.binary()), pa.array(inner, pa.int64()), pa.array(tails, pa.binary())]
            kept = ["row", "id", "n_bytes", "chunk"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, "n_tokens", "head", "inner", "tail"])

    return run


def _scan(tokenizer_path: str):
    def run(chunks: pd.DataFrame) -> pd.DataFrame:
        transducer = Transducer(tokenizer_path)
        chunks = chunks.sort_values("chunk")
        maps = [(head, None if pd.isna(inner) else int(inner), tail) for head, inner, tail in zip(chunks["head"], chunks["inner"], chunks["tail"], strict=True)]
        return chunks[["id", "n_bytes"]].head(1).assign(n_tokens=total(prefix_scan(maps, transducer)[-1], transducer))

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row ``(id, n_bytes, n_tokens)`` per document.

    Counts are those of the tokenizer library for the whole text, without
    added special tokens. A null text counts as empty, with 0 bytes and
    tokens. Rows that repeat an id and null ids get a row each. Other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    texts = texts.withColumn("chunks", F.greatest(F.ceil(F.length("text") / chunk_chars).cast("int"), F.lit(1)))
    cut = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: F.substring("text", i * chunk_chars + 1, F.lit(chunk_chars)))
    chunks = texts.select("row", "id", "n_bytes", "chunks", F.posexplode(cut).alias("chunk", "chunk_text")).withColumn("chunk_text", F.col("chunk_text").cast("binary"))
    id_type = texts.schema["id"].dataType.simpleString()
    maps = stage(chunks.mapInArrow(_chunk_maps(tokenizer_path), f"row long, id {id_type}, n_bytes long, chunk int, n_tokens long, head binary, inner long, tail binary"), "chunk-maps")
    whole = maps.where("n_tokens is not null").select("id", "n_bytes", "n_tokens")
    cut_texts = maps.where("n_tokens is null").groupBy("row").applyInPandas(_scan(tokenizer_path), f"id {id_type}, n_bytes long, n_tokens long")
    return whole.union(cut_texts)
