"""Token ids of documents in binary files, with Elias-Fano coded document ends.

A file holds the ids of consecutive documents as one array of 16- or 32-bit
numbers. Behind it lie two Elias-Fano sequences, the documents' ends in that
array and their ids, and a footer with the lengths of the parts. Documents are
in ascending order of their ids within and across files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm import elias_fano
from demandlens.llm.storage import new_shared_folder, open_file, stage, write_file
from demandlens.llm.word_tokenizer import word_ids

# Ids after which a file is closed.
IDS_PER_FILE = 4_000_000
# Bytes of the parts (token array, ends, document ids), first document id, bytes per token, format mark.
_FOOTER = struct.Struct("<QQQqI4s")
_MARK = b"TKEF"
_FILES = "first_doc long, uri string, n_docs long, n_tokens long"


def _write(folder: str, doc_ids: list[int], ends: np.ndarray, tokens: np.ndarray) -> dict:
    """Write one file under a name of its own, so that a repeated task never meets its forerunner's."""
    width = 2 if not len(tokens) or tokens.max() < 2**16 else 4
    data = tokens.astype(f"<u{width}").tobytes()
    first = doc_ids[0]
    parts = [data, elias_fano.encode(ends), elias_fano.encode(np.array(doc_ids, np.int64) - first)]
    uri = f"{folder}/{uuid.uuid4().hex}.tokens"
    write_file(uri, [*parts, _FOOTER.pack(*map(len, parts), first, width, _MARK)])
    return {"first_doc": first, "uri": uri, "n_docs": len(doc_ids), "n_tokens": len(tokens)}


def _writer(folder: str, tokenizer_path: str, end_id: int, ids_per_file: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = np.array([end_id], np.uint32)
        doc_ids, parts, size = [], [], 0

        def file() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            return pa.RecordBatch.from_pylist([_write(folder, doc_ids, ends, np.concatenate(parts))])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.concatenate([words.encode(text.as_py() or b""), end])
                doc_ids.append(doc_id.as_py())
                parts.append(ids)
                size += len(ids)
                if size >= ids_per_file:
                    yield file()
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield file()

    return run


class TokenFile:
    """Random access to one file: ``len``, ``doc_id(i)`` and ``tokens(i)``."""

    def __init__(self, uri: str) -> None:
        self._file = open_file(uri)
        at = self._file.size() - _FOOTER.size
        tokens, ends, doc_ids, self._first, self._width, mark = _FOOTER.unpack(self._file.read_at(_FOOTER.size, at))
        if mark != _MARK:
            raise ValueError(f"{uri} is not a token file")
        self.ends = elias_fano.EliasFano(self._file.read_at(ends, tokens))
        self.doc_ids = elias_fano.EliasFano(self._file.read_at(doc_ids, tokens + ends))

    def __len__(self) -> int:
        return len(self.ends)

    def doc_id(self, i: int) -> int:
        return self._first + self.doc_ids[i]

    def read(self, begin: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at((end - begin) * self._width, begin * self._width), f"<u{self._width}")

    def tokens(self, i: int) -> np.ndarray:
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, begin, tokens)`` of every document, reading the array in one go."""
        ends = self.ends.all()
        tokens = self.read(0, int(ends[-1]))
        begins = np.concatenate([[0], ends[:-1]])
        for doc_id, begin, end in zip(self.doc_ids.all() + self._first, begins, ends, strict=True):
            yield int(doc_id), int(begin), tokens[begin:end]


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Encode whole texts and write them; return ``(first_doc, uri, n_docs, n_tokens, start)`` per file.

    ``start`` counts the ids in all files before. Each document ends with
    ``end_id``; a null or empty text is that id alone. Rows that repeat an id
    are documents of their own, in any order. Rows with a null id cannot be
    found again and are left out. An empty table gives no file. Other columns
    are ignored.
    """
    folder = new_shared_folder(docs.sparkSession, "tokens")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")).where("id is not null")
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    files = stage(ordered.mapInArrow(_writer(folder, tokenizer_path, end_id, ids_per_file), _FILES), "token-files")
    before = Window.orderBy("first_doc", "n_docs", "uri").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column(0), batch.column(1), strict=True):
            rows = [(doc_id, start.as_py() + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, begin, ids in TokenFile(uri.as_py()).documents()]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read from the files."""
    spread = files.select("uri", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 2)
    return spread.mapInArrow(_reader, "doc_id long, start long, n_tokens long, ids_crc32 long")
