"""Tokens of two tokenizers lined up by the bytes they cover, and which pairs belong together corpus-wide.

The tokenizer libraries tell which characters each token covers. That cuts a
text where tokens end between characters. Where tokens share a character, or a
byte stands for itself, their decoded bytes give the exact cuts.

Neither tokenizer joins what comes before a space or line end with what
follows, so texts are cut there. Frequent pieces are aligned once per process
and kept. Should a pair of tokenizers behave otherwise, texts stay whole.

Counts over all documents can't be known while texts are aligned. So links are
written in chunks of documents, along with each chunk's distinct pairs. Only these
pairs are shuffled to be counted, and each chunk then looks its counts up.
"""

from __future__ import annotations

import hashlib
import re
from collections import ChainMap
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from demandlens.llm.storage import stage

# Links after which a chunk of documents is closed.
CHUNK_LINKS = 1_000_000
# Aligned pieces kept per process: those in use lately, up to twice this number. Longer ones aren't kept.
KEPT_PIECES = 300_000
KEPT_CHARS = 64
# A text up to the next space or line end that follows a visible character.
_PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# A token that would join a visible character with a space or line end behind it.
_JOINING = re.compile("[^▁][▁\n]")
# Short texts are encoded faster, so that many pieces are joined to texts of this number.
_PIECES_AT_ONCE = 100
_CHARS_AT_ONCE = 100_000
# Documents that are aligned at once.
_TEXTS_AT_ONCE = 64
_PROBES = ("a b", "The  quick\tfox's\n\n 3,5 \n", "é \n ü ñ\r\n.x ", "x\n\ny  ", "...! 日本 語　a\xa0 b 🙂", "  \n")


def byte_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from the bytes its characters span and the size of its own bytes.

    A span is right if no later token begins inside it. Tokens that share
    their characters with the next, or span none, end after their own bytes.
    """
    clean = ends > begins
    clean[:-1] &= (begins[1:] >= ends[:-1]) | (ends[1:] <= begins[1:])
    last = np.maximum.accumulate(np.where(clean, np.arange(len(ends)), -1))
    own = sizes.cumsum()
    return own + np.where(last >= 0, ends[last] - own[last], 0)


def _endings(count: int, *marks: str) -> list[np.ndarray]:
    """The numbers below ``count`` as text, once with each mark behind."""
    return [np.array([f"{i}{mark}" for i in range(count)], object) for mark in marks]


class Aligner:
    """Aligns texts by a ``tokenizers`` file (A) and a ``sentencepiece`` file (B)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        # Byte-level vocabularies write a byte as the character of its number, or as one from 256 on if that can't be seen.
        letters = sorted(ByteLevel.alphabet())
        seen = {ord(c) for c in letters if ord(c) < 256}
        byte_of = {c: ord(c) for c in letters if ord(c) < 256} | dict(zip((c for c in letters if ord(c) > 255), (b for b in range(256) if b not in seen), strict=True))
        vocabulary = {i: t for t, i in self._a.get_vocab().items()}
        written = [vocabulary.get(i, "") for i in range(max(vocabulary) + 1)]
        self._bytes_a = [bytes(map(byte_of.__getitem__, t)) if set(t) <= byte_of.keys() else t.encode() for t in written]
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        names = list(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        self._bytes_b = [bytes([int(name[1:-1], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self._sizes = [np.array(list(map(len, pieces)), np.int64) for pieces in (self._bytes_a, self._bytes_b)]
        self._text_a, self._text_b = _endings(len(self._bytes_a), ",", "|"), _endings(len(names), ",", ";", "\n")
        self._young: dict[str, tuple | None] = {}
        self._old: dict[str, tuple | None] = {}
        self._by_piece = False
        if not any(map(_JOINING.search, names)) and len(self._b.encode("\n")) == 2:
            whole = self(_PROBES)
            self._by_piece = True
            self._by_piece = self(_PROBES) == whole

    def _tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]] | None:
        """Per tokenizer: ids of all texts in a row, and where each token's characters begin and end in bytes; ``None`` if bytes are lost.

        B's library puts a space before all that it encodes. So a whole text
        goes without its own, and pieces go behind a line end, which joins neither side.
        """
        skipped, shift = (2, -1) if self._by_piece else (0, 1)
        given = ["\n" + t if self._by_piece else t[1:] for t in texts]
        found_b = self._b.encode(given, return_type="offset_mapping", return_bytes=True, num_threads=1)
        ids, spans, at = ([], []), ([], []), 0
        for text, b in zip(texts, found_b, strict=True):
            data, a = text.encode(), self._a.encode(text, add_special_tokens=False)
            for side, own, pieces in ((0, a.ids, self._bytes_a), (1, b["ids"][skipped:], self._bytes_b)):
                if b"".join(map(pieces.__getitem__, own)) != data:
                    return None
                ids[side].extend(own)
            own_a, own_b = (np.fromiter(chain.from_iterable(own), np.int64, 2 * len(own)).reshape(-1, 2) for own in (a.offsets, b["offsets"][skipped:]))
            if len(data) != len(text):
                starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                own_a = np.append(starts, len(data))[own_a]
            spans[0].append(own_a + at)
            spans[1].append(own_b + at + shift)
            at += len(data)
        return [(np.array(i), *np.concatenate(s).T) for i, s in zip(ids, spans, strict=True)]

    def _align(self, pieces: list[str]) -> list[tuple | None]:
        """Per piece: the numbers of A tokens, B tokens and groups, the linked ids as bytes, and the groups as text.

        Pieces are aligned as one text. Every end of a token closes one overlap of an
        A and a B token, and a common end closes a group. Where the tokens' bytes
        are not those of the text, each piece is tried alone, and the result is ``None``.
        """
        found = self._tokens(["".join(pieces[i : i + _PIECES_AT_ONCE]) for i in range(0, len(pieces), _PIECES_AT_ONCE)])
        if found is None:
            return [None] if len(pieces) == 1 else [self._align([p])[0] for p in pieces]
        (ids_a, *spans_a), (ids_b, *spans_b) = found
        ends_a, ends_b = byte_ends(*spans_a, self._sizes[0][ids_a]), byte_ends(*spans_b, self._sizes[1][ids_b])
        ends = np.union1d(ends_a, ends_b)
        links = (ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]).astype(np.uint64).tobytes()
        groups = np.intersect1d(ends_a, ends_b, assume_unique=True)
        borders = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        upto_a, upto_b, upto, upto_groups = (np.searchsorted(e, borders, "right").tolist() for e in (ends_a, ends_b, ends, groups))

        # Groups as text: A ids, a bar, B ids; behind the last id of a piece comes a line end.
        text = np.empty(len(ids_a) + len(ids_b), object)
        last_a, last_b = np.searchsorted(ends_a, groups), np.searchsorted(ends_b, groups)
        mark_a, mark_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        mark_a[last_a] = mark_b[last_b] = True
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        at_a, at_b = np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a], np.arange(len(ids_b)) + last_a[group_b] + 1
        text[at_a] = np.where(mark_a, self._text_a[1][ids_a], self._text_a[0][ids_a])
        text[at_b] = np.where(mark_b, self._text_b[1][ids_b], self._text_b[0][ids_b])
        final = np.array(upto_b) - 1
        text[at_b[final]] = self._text_b[2][ids_b[final]]
        texts = "".join(text.tolist()).split("\n")
        counts = (np.diff(u, prepend=0).tolist() for u in (upto_a, upto_b, upto_groups))
        return [(*n, links[8 * begin : 8 * end], own) for *n, begin, end, own in zip(*counts, [0, *upto[:-1]], upto, texts[:-1], strict=True)]

    def _learn(self, missing: list[str]) -> dict[str, tuple | None]:
        """Alignments of new pieces, many at a time; those that end in white space could join the next and go alone."""
        found, together, size = {}, [], 0
        for piece in missing:
            if piece[-1].isspace():
                found[piece] = self._align([piece])[0]
                continue
            together.append(piece)
            size += len(piece)
            if size >= _CHARS_AT_ONCE:
                found |= zip(together, self._align(together), strict=True)
                together, size = [], 0
        if together:
            found |= zip(together, self._align(together), strict=True)
        return found

    def __call__(self, texts: Sequence[str | None]) -> list[tuple | None]:
        """The alignment of a space and each text; ``None`` for a null or empty one, or where bytes are lost."""
        if not self._by_piece:
            return [self._align([" " + t])[0] if t else None for t in texts]
        cut = [_PIECES.findall(" " + t) if t else [] for t in texts]
        missing = set(chain.from_iterable(cut)).difference(self._young)
        known = {piece: self._old[piece] for piece in missing & self._old.keys()}
        known |= self._learn(list(missing.difference(known)))
        self._young.update((piece, found) for piece, found in known.items() if len(piece) <= KEPT_CHARS)
        known = ChainMap(self._young, known) if any(len(piece) > KEPT_CHARS for piece in known) else self._young
        found = [_sum(list(map(known.__getitem__, pieces))) if pieces else None for pieces in cut]
        if len(self._young) > KEPT_PIECES:
            self._old, self._young = self._young, {}
        return found


def _sum(parts: list[tuple | None]) -> tuple | None:
    """The alignment of a text from those of its pieces."""
    if None in parts:
        return None
    n_a, n_b, n_groups, links, groups = zip(*parts, strict=True)
    return sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(groups)


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per process, so that all tasks it runs share what it keeps."""
    return Aligner(path_a, path_b)


_RESULTS = ("n_a", "n_b", "n_groups", "n_links")


def _chunk(number: int, docs: list[tuple], links: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    """One row: the documents' results, the distinct pairs with their documents, and all links in order.

    A link is numbered by its document and the place of its pair. The sorted
    numbers are kept as their differences, which compress well.
    """
    pairs, place = np.unique(np.frombuffer(b"".join(links), np.uint64), return_inverse=True)
    doc = np.repeat(np.arange(len(docs)), [len(own) // 8 for own in links])
    numbers = np.sort(doc * max(len(pairs), 1) + place)
    steps = np.diff(numbers, prepend=0)
    first = np.diff(numbers, prepend=-1) > 0
    holding = np.bincount(numbers[first] % max(len(pairs), 1), minlength=len(pairs))
    ids, groups, *results = zip(*docs, strict=True)
    columns = [pa.array([number], pa.int64()), pa.array([list(ids)], pa.list_(id_type)), pa.array([list(groups)], pa.list_(pa.string()))]
    columns += [pa.array([list(column)], pa.list_(pa.int64())) for column in results]
    columns += [pa.array([values.astype(np.int64)], pa.list_(pa.int64())) for values in (pairs, holding)]
    columns.append(pa.array([zstandard.compress(steps.astype(np.int64).tobytes())], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["chunk", "ids", "groups", *_RESULTS, "pairs", "holding", "steps"])


def _align_texts(path_a: str, path_b: str, chunk_links: int):
    """A ``mapInArrow`` function from (id, text) to chunks of aligned documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        number = TaskContext.get().partitionId() << 32
        docs, links, size, id_type = [], [], 0, None
        for batch in chain.from_iterable((b.slice(i, _TEXTS_AT_ONCE) for i in range(0, len(b), _TEXTS_AT_ONCE)) for b in batches):
            id_type = batch.column(0).type
            for id_, found in zip(batch.column(0).to_pylist(), aligner(batch.column(1).to_pylist()), strict=True):
                n_a, n_b, n_groups, own, groups = found or (0, 0, 0, b"", "")
                docs.append((id_, hashlib.sha256(groups.encode()).hexdigest() if found else "", n_a, n_b, n_groups, len(own) // 8))
                links.append(own)
                size += len(own) // 8 + 1
                if size >= chunk_links:
                    yield _chunk(number, docs, links, id_type)
                    docs, links, size, number = [], [], 0, number + 1
        if docs:
            yield _chunk(number, docs, links, id_type)

    return run


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From chunks with the counts of their pairs, in order, to one row per document."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for i in range(len(batch)):
            own = {name: column[i] for name, column in columns.items()}
            ends = np.cumsum([0, *own["n_links"].as_py()])
            counts = own["counts"].values
            sums = []
            if len(counts):
                steps = np.frombuffer(zstandard.decompress(own["steps"].as_py()), np.int64)
                place = steps.cumsum() % len(counts)
                for name in ("best", "documents"):
                    values = counts.field(name).to_numpy(zero_copy_only=False).astype(np.int64)[place]
                    sums.append(np.diff(np.concatenate([[0], values.cumsum()])[ends]))
            else:
                sums = [np.zeros(len(ends) - 1, np.int64)] * 2
            kept = [own[name].values for name in ("ids", *_RESULTS)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), own["groups"].values], names=["id", *_RESULTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text", chunk_links: int = CHUNK_LINKS) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per document.

    Tokens of A and B are linked if they cover a common byte of a space and
    the text. Groups end where tokens of both end. A pair of ids counts as often
    as there are documents that link it; ``count_sum`` adds that up over a
    document's links, and ``n_best`` counts its links whose pair is the most
    frequent of its A id. The digest is that of all groups as text.

    Null and empty texts, and those whose bytes one of the tokenizers changes,
    have no tokens: zeros and an empty digest. Rows that repeat an id are
    documents of their own. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    results = ", ".join(f"{name} array<long>" for name in (*_RESULTS, "pairs", "holding"))
    chunks = stage(texts.mapInArrow(_align_texts(path_a, path_b, chunk_links), f"chunk long, ids array<{id_type}>, groups array<string>, {results}, steps binary"), "aligned-chunks")

    held = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "holding"))).withColumnRenamed("pairs", "pair")
    counts = held.groupBy("pair").agg(F.sum("holding").alias("documents")).withColumn("id_a", F.shiftright("pair", 32))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")))
    known = held.join(counts, "pair").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("counts"))
    no_pairs = F.array().cast("array<struct<pair:long,documents:long,best:boolean>>")
    joined = chunks.drop("pairs", "holding").join(known, "chunk", "left").withColumn("counts", F.coalesce("counts", no_pairs))
    return joined.mapInArrow(_look_up, f"id {id_type}, {', '.join(f'{c} long' for c in (*_RESULTS, 'n_best', 'count_sum'))}, groups_sha256 string")
