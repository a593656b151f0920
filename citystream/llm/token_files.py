"""Token ids on disk in the fewest bits that the vocabulary needs.

A file holds blocks of bit-packed ids, then an index: the byte offset of every
block, and each document's id and first token. Ids lie back to back across
documents, so any range can be read by its blocks alone and unpacked as a whole.

Layout: blocks | block offsets (uint64) | documents (Arrow stream: ``doc_id``,
``end``) | footer of six uint64 (offset of the block offsets, offset of the
documents, number of ids, bits per id, ids per block, format version).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.tokens import read_tokenizer, shared_encoder
from citystream.session import run_folder

BLOCK = 1 << 14
FOOTER = 6
VERSION = 1


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids as a stream of ``bits``-wide fields in 64-bit words, padded to 64 ids."""
    lanes = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    lanes.ravel()[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        out[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return out.ravel()


def unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    """The inverse of :func:`pack_bits`, with its padding."""
    words = packed.reshape(-1, bits)
    out = np.empty((len(words), 64), dtype=np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        lane = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            lane = lane | (words[:, word + 1] << np.uint64(64 - shift))
        out[:, i] = lane & mask
    return out.ravel()


def write_tokens(target, documents: Iterable[tuple[int | None, np.ndarray]], vocabulary: int) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs to an open stream; returns their number and that of all ids."""
    bits = max(1, int(vocabulary - 1).bit_length())
    doc_ids, ends, offsets, held, at, n = [], [], [0], [], 0, 0

    def flush(ids: np.ndarray) -> None:
        nonlocal at
        for i in range(0, len(ids), BLOCK):
            at += target.write(pack_bits(ids[i : i + BLOCK], bits).astype("<u8").tobytes())
            offsets.append(at)

    waiting = 0
    for doc_id, ids in documents:
        held.append(ids)
        n, waiting = n + len(ids), waiting + len(ids)
        doc_ids.append(doc_id)
        ends.append(n)
        if waiting >= 64 * BLOCK:
            ids = np.concatenate(held)
            whole = waiting - waiting % BLOCK
            flush(ids[:whole])
            held, waiting = [ids[whole:]], waiting - whole
    if waiting:
        flush(np.concatenate(held))
    index = target.write(np.array(offsets, dtype="<u8").tobytes())
    table = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "end": pa.array(ends, pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_batch(table)
    target.write(sink.getvalue())
    target.write(np.array([at, at + index, n, bits, BLOCK, VERSION], dtype="<u8").tobytes())
    return len(doc_ids), n


class TokenFile:
    """Random access to the ids of a file written by :func:`write_tokens`."""

    def __init__(self, source):
        self.source = source
        end = source.size() - 8 * FOOTER
        at, documents, self.n_ids, self.bits, self.block, version = map(int, self._words(end, end + 8 * FOOTER))
        if version != VERSION:
            raise ValueError(f"unknown token file version {version}")
        self.offsets = self._words(at, documents)
        source.seek(documents)
        table = pa.ipc.open_stream(source.read(end - documents)).read_all()
        self.doc_ids = table["doc_id"].to_pylist()
        self.bounds = np.concatenate([[0], table["end"].to_numpy()]).astype(np.int64)

    def _words(self, start: int, end: int) -> np.ndarray:
        self.source.seek(start)
        return np.frombuffer(self.source.read(end - start), dtype="<u8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``, reading only their blocks."""
        if start >= end:
            return np.empty(0, dtype=np.uint32)
        first, last = start // self.block, (end - 1) // self.block + 1
        packed = self._words(int(self.offsets[first]), int(self.offsets[last]))
        return unpack_bits(packed, self.bits)[start - first * self.block : end - first * self.block]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of every document in order."""
        i, n = 0, len(self.doc_ids)
        while i < n:
            j = max(i + 1, int(np.searchsorted(self.bounds, self.bounds[i] + ids_at_once, side="right")) - 1)
            ids = self.ids(int(self.bounds[i]), int(self.bounds[j]))
            for k in range(i, j):
                yield self.doc_ids[k], int(self.bounds[k]), ids[self.bounds[k] - self.bounds[i] : self.bounds[k + 1] - self.bounds[i]]
            i = j


def write_token_files(documents: DataFrame, end_id: int, tokenizer_folder: str | None = None) -> list[tuple[str, int, int]]:
    """Encode whole texts and write them in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` (integer) and ``text``. ``end_id`` follows each
    document; a null text is an empty one. Rows without an id come first, and
    rows that repeat an id stand side by side. Returns ``(path, documents, ids)``
    of every file, in order, from a new folder of shared storage. A task that
    runs again writes a new file, and only files of finished tasks are listed.
    """
    folder = run_folder(documents.sparkSession, "token-files")
    definition = read_tokenizer(tokenizer_folder)

    def write(batches):
        encode = shared_encoder(definition)
        end = np.array([end_id], dtype=np.uint32)
        first = []

        def rows():
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                first.extend(doc_ids[: not first])
                for doc_id, ids in zip(doc_ids, encode.encode(batch.column(1))):
                    yield doc_id, np.concatenate([ids, end])

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{path}/{name}") as target:
            n_documents, n_ids = write_tokens(target, rows(), max(encode.vocabulary, end_id + 1))
        if n_documents:
            yield pa.RecordBatch.from_pylist(
                [{"first": first[0], "path": f"{folder}/{name}", "documents": n_documents, "ids": n_ids}],
                schema=pa.schema([("first", pa.int64()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
            )

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    written = ordered.mapInArrow(write, "first long, path string, documents long, ids long").collect()
    written.sort(key=lambda row: (row["first"] is not None, row["first"]))
    return [(row["path"], row["documents"], row["ids"]) for row in written]


def read_token_files(spark, files: list[tuple[str, int, int]]) -> DataFrame:
    """Read token files as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, over all files in the order
    given. ``ids`` are little-endian unsigned 32-bit integers.
    """
    before, rows = 0, []
    for path, _, n_ids in files:
        rows.append((path, before))
        before += n_ids
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    held, size = [], 0
                    for doc_id, start, ids in TokenFile(source).documents():
                        held.append((doc_id, base + start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size >= 1 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    paths = spark.createDataFrame(rows, "path string, base long").repartition(max(1, len(rows)))
    return paths.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
