"""Training sequences of a fixed length, filled evenly by Karmarkar-Karp differencing.

Documents become token ids and are cut into pieces. Pieces of one task are
packed a bounded group at a time: partial partitions into windows are merged,
always the two most uneven ones, with the fullest windows of one meeting the
emptiest of the other. Where the fullest window exceeds the capacity, the group
is packed again into one window more.
"""

from __future__ import annotations

import heapq
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.tokens import read_tokenizer, shared_encoder

#: Pieces that are packed together.
GROUP_PIECES = 1024
#: A document's part beyond its last full sequence is cut into pieces of at most
#: this share of a sequence, which leaves little padding.
PIECES_PER_SEQUENCE = 4

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` sets, with sums as equal as differencing makes them; empty sets are left out."""
    # Of each partition only the filled sets are held, the fullest first.
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        over = max(0, len(one) + len(other) - windows)
        apart = len(one) - over
        met = [(a + b, (x, y)) for (a, x), (b, y) in zip(one[apart:], reversed(other[len(other) - over :]))]
        merged = one[:apart] + met + other[: len(other) - over][::-1]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
        order += 1
    found = []
    for _, tree in heap[0][2] if heap else []:
        items, waiting = [], [tree]
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting.extend(node)
            elif node is not None:
                items.append(node)
        found.append(sorted(items))
    return found


def windows_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows found whose sums all fit the capacity."""
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        found = difference(sizes, count)
        if max((sum(sizes[i] for i in items) for items in found), default=0) <= capacity:
            return [items for items in found if items]
        count += 1


def pack_documents(documents: DataFrame, end_id: int, sequence_tokens: int = 2048, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``sequence_tokens`` ids.

    ``documents`` needs ``doc_id`` (integer) and ``text``; a null text is an empty
    one. ``end_id`` follows each document. Returns one row per piece: ``doc_id``,
    ``start`` (its document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. Every row of the input is packed, also those that
    repeat or lack an id. Tasks pack what they read, without a shuffle.
    """
    definition = read_tokenizer(tokenizer_folder)
    most = max(1, sequence_tokens // PIECES_PER_SEQUENCE)

    def pack(batches):
        encode, task = shared_encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=np.uint32)
        counter = task << 33

        def sequences(pieces, groups):
            nonlocal counter
            rows = []
            for items in groups:
                offset = 0
                for i in items:
                    doc_id, start, ids, total = pieces[i]
                    rows.append((doc_id, start, len(ids), total, counter, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                counter += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        full, parts = [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                whole = len(ids) - len(ids) % sequence_tokens
                full += [(doc_id, i, ids[i : i + sequence_tokens], len(ids)) for i in range(0, whole, sequence_tokens)]
                parts += [(doc_id, i, ids[i : min(i + most, len(ids))], len(ids)) for i in range(whole, len(ids), most)]
                if len(full) >= GROUP_PIECES:
                    yield sequences(full, [[i] for i in range(len(full))])
                    full = []
                if len(parts) >= GROUP_PIECES:
                    yield sequences(parts, windows_within([len(p[2]) for p in parts], sequence_tokens))
                    parts = []
        if full:
            yield sequences(full, [[i] for i in range(len(full))])
        if parts:
            yield sequences(parts, windows_within([len(p[2]) for p in parts], sequence_tokens))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pack, SCHEMA)
