"""Near-duplicate documents by SimHash fingerprints, linked through shared neighbours.

A fingerprint has one bit per bit of the shingle hashes: the value that most of
them have there. To find all pairs that differ in few bits, every fingerprint
emits all variants within half that distance. Two fingerprints meet in the
middle: they share a variant exactly when they are close enough. A variant has few
possible neighbours, so no group grows with the data, and linking each member of
a variant's group to the least one keeps all connections in as many rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystream.llm.components import connected_components
from citystream.llm.scratch import settle
from citystream.llm.words import Words, words

BITS = 64
#: Seed of the shingle hashes, as in Spark's own ``xxhash64``.
SEED = 42
#: Shingles are hashed this many at a time, so memory does not follow a text's length.
BLOCK = 1 << 18


def _spaced(group: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a group joined by single spaces, and where each starts and ends."""
    lengths = group.ends - group.starts
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    joined = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
    inside = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)
    joined[inside] = group.data[np.arange(len(inside)) + np.repeat(group.starts - np.cumsum(lengths) + lengths, lengths)]
    return joined.tobytes(), starts, starts + lengths


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of every text, as signed integers; 0 for a text without words."""
    found = []
    for group in words(texts, lower=True):
        joined, starts, ends = _spaced(group)
        sizes = np.diff(group.first)
        counts = np.where(sizes > 0, np.maximum(sizes - shingle_words + 1, 1), 0)
        owner = np.repeat(np.arange(len(sizes)), counts)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + group.first[owner]
        last = np.minimum(begin + shingle_words, group.first[owner + 1]) - 1
        ones = np.zeros((len(sizes), BITS), dtype=np.int64)
        for at in range(0, len(owner), BLOCK):
            part = slice(at, at + BLOCK)
            spans = zip(starts[begin[part]].tolist(), ends[last[part]].tolist())
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            texts_here, first = np.unique(owner[part], return_index=True)
            ones[texts_here] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        found.append(np.packbits(2 * ones > counts[:, None], axis=1).view(">i8").ravel().astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), shingle_words))], names=["doc_id", "bits"])

    return run


def similar_fingerprints(bits: DataFrame, half_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``bits`` that differ in at most twice ``half_distance`` bits."""
    masks = [sum(1 << i for i in chosen) for n in range(half_distance + 1) for chosen in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in masks])
    variants = bits.select("bits", F.explode(masks).alias("mask")).select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant"))
    # A window needs one shuffle of the variants, where a join with the least of each group needs two.
    met = variants.select("bits", F.min("bits").over(Window.partitionBy("variant")).alias("least"))
    pairs = met.where("bits != least").select(F.col("least").alias("a"), F.col("bits").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * half_distance)


def simhash_groups(documents: DataFrame, shingle_words: int = 3, half_distance: int = 1) -> DataFrame:
    """Group the documents whose fingerprints differ in at most twice ``half_distance`` bits, directly or over others.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Letters A-Z are compared without case, and repeated shingles count each
    time. A text with fewer words has one shingle of them all; null and empty texts
    have the fingerprint 0, which links like any other. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest id that can be reached). A row without id links nothing and has no
    component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = settle(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"), "simhash")
    first = settle(docs.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash")
    parts = connected_components(similar_fingerprints(first.select("bits"), half_distance))
    placed = first.join(parts, first.bits == parts.node, "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("bits", "component_id")
    return docs.join(named, "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
