"""Text scores from an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs; the counts lie in shared storage as arrays
sorted by hash, split into shards by the hash's first bits. Scoring workers map
the arrays into memory and read only the pages that their texts touch, so the
model may exceed any machine's memory.

Tokens are the words of a text, A-Z folded to lower case, then one end mark. The
word before a text's first is the end mark too. With c the count of a pair, the
probability of word w after v is

    (c - D(c)) / count(v) + g(v) * p(w)

where the discount D depends on whether c is 1, 2 or more, g(v) is the share that
the discounts take from v's pairs, and p(w) is made the same way from the number of
different words seen before w, with the uniform distribution below it. An unseen
word has the uniform share of one more word type.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.words import mix, words
from citystream.session import local_path, run_folder

#: The end mark's place among the word hashes.
END = np.uint64(0x5BD1E9955BD1E995)
#: Bytes of training text for each shard of the counts.
SHARD_BYTES = 1 << 24
LEAST_SHARD_BITS = 6
UNKNOWN = -1


class Model(NamedTuple):
    """A trained model: its folder of arrays and the figures that all texts share."""

    folder: str
    bits: int
    first_ids: tuple[int, ...]
    tokens: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_pairs: int
    word_share: float

    @property
    def vocabulary(self) -> int:
        return self.first_ids[-1]


def discounts(counts_of_counts) -> tuple[float, ...]:
    """What to take from counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (float(n) for n in counts_of_counts)
    if not (one and two and three and four):
        return 0.0, 0.5, 0.75, 0.9
    y = one / (one + 2 * two)
    found = 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three
    return 0.0, *(min(max(d, 0.1), n - 0.05) for n, d in enumerate(found, 1))


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name at once, so a repeated task does no harm."""
    part = os.path.join(folder, f"{name}.{uuid.uuid4().hex}.part")
    array.tofile(part)
    os.replace(part, os.path.join(folder, name))


class Arrays:
    """The memory-mapped arrays of a folder, by name and shard."""

    def __init__(self, folder: str, bits: int, first_ids: tuple[int, ...]):
        self.folder, self.bits, self.first_ids = folder, bits, np.array(first_ids)
        self.open: dict[str, np.ndarray] = {}

    def get(self, name: str, shard: int, dtype) -> np.ndarray:
        key = f"{name}-{shard}"
        if key not in self.open:
            path = os.path.join(self.folder, key)
            there = os.path.exists(path) and os.path.getsize(path)
            self.open[key] = np.memmap(path, dtype=dtype, mode="r") if there else np.empty(0, dtype=dtype)
        return self.open[key]

    def _shards(self, sorted_hashes: np.ndarray):
        bounds = np.searchsorted(sorted_hashes >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        return ((s, slice(a, b)) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b)

    def find(self, name: str, hashes: np.ndarray):
        """For distinct hashes: their order, and by shard where they stand in the sorted array."""
        order = np.argsort(hashes)
        ranked = hashes[order]
        for shard, part in self._shards(ranked):
            held = self.get(name, shard, np.uint64)
            if len(held):
                at = np.minimum(np.searchsorted(held, ranked[part]), len(held) - 1)
                hit = held[at] == ranked[part]
                yield shard, order[part][hit], at[hit]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, or UNKNOWN."""
        codes, distinct = pd.factorize(hashes)
        found = np.full(len(distinct), UNKNOWN, dtype=np.int64)
        for shard, which, at in self.find("words", distinct):
            found[which] = self.first_ids[shard] + at
        return found[codes]

    def of_words(self, name: str, dtype, ids: np.ndarray, columns: int = 1) -> np.ndarray:
        """Figures kept for each word, by known ids."""
        out = np.zeros((len(ids), columns), dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        bounds = np.searchsorted(ids[order], self.first_ids)
        for shard, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                which = order[a:b]
                out[which] = self.get(name, shard, dtype).reshape(-1, columns)[ids[which] - self.first_ids[shard]]
        return out


@lru_cache(maxsize=2)
def _arrays(folder: str, bits: int, first_ids: tuple[int, ...]) -> Arrays:
    return Arrays(folder, bits, first_ids)


def _tokens(column: pa.Array):
    """Word hashes of each group of texts with the end mark after each, and their bounds."""
    for group in words(column, lower=True):
        ends = group.first[1:]
        yield np.insert(group.hashes, ends, END), np.r_[0, ends + np.arange(1, len(ends) + 1)], len(ends)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash per pair of word ids; different pairs never share one while ids fit 32 bits."""
    return mix((before.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64))


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`citystream.llm.words.mix`."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(0x319642B2D24D8EC3)
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(0x96DE1B173F119089)
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined, summed = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined, summed = joined[order], summed[order]
    first = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]])
    return joined[first], np.add.reduceat(summed, first)


BLOCK = "shard int, keys binary, counts binary"
#: Distinct keys that a task gathers before it sends them on.
HELD = 4_000_000


def _count(keys_of, bits: int):
    """Count keys within the task and send them on by shard, as sorted blocks."""

    def blocks(keys, counts):
        keys, counts = _summed(keys, counts)
        bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        parts = [(s, a, b) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        for s, a, b in parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([s], pa.int32()), pa.array([keys[a:b].tobytes()], pa.binary()), pa.array([counts[a:b].astype(np.uint32).tobytes()], pa.binary())],
                names=["shard", "keys", "counts"],
            )

    def run(batches):
        keys, counts, held = [], [], 0
        for batch in batches:
            for found in keys_of(batch.column(0)):
                distinct, number = np.unique(found, return_counts=True)
                keys.append(distinct)
                counts.append(number)
                held += len(distinct)
                if held >= 2 * HELD:
                    merged = _summed(keys, counts)
                    keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
                    if held >= HELD:
                        yield from blocks(keys, counts)
                        keys, counts, held = [], [], 0
        if keys:
            yield from blocks(keys, counts)

    return run


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    counts = [np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in table["counts"]]
    return table["shard"][0].as_py(), *_summed(keys, counts)


def _counts_of_counts(counts: np.ndarray) -> dict[str, int]:
    return {f"n{k}": int((counts == k).sum()) for k in (1, 2, 3, 4)}


def train(documents: DataFrame) -> Model:
    """Count the words and word pairs of every ``text`` and store the model.

    A null text is an empty one: an end mark alone. The arrays go to a new folder
    of shared storage, which workers must reach as a mounted path.
    """
    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_SHARD_BITS, (int(size) // SHARD_BYTES).bit_length())
    folder = local_path(run_folder(documents.sparkSession, "language-model"))
    if "://" in folder:
        raise ValueError("the shared folder must be mounted on all machines, so that workers can map its files")
    os.makedirs(folder)

    def save_words(table):
        shard, hashes, counts = _merged(table)
        _save(folder, f"words-{shard}", hashes)
        _save(folder, f"counts-{shard}", counts)
        return pa.table({"shard": [shard], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    word_blocks = texts.mapInArrow(_count(lambda column: (hashes for hashes, _, _ in _tokens(column)), bits), BLOCK)
    sizes = {row.shard: row for row in word_blocks.groupBy("shard").applyInArrow(save_words, "shard long, words long, tokens long").collect()}
    first_ids = [0]
    for shard in range(1 << bits):
        first_ids.append(first_ids[-1] + (sizes[shard].words if shard in sizes else 0))
    first_ids = tuple(first_ids)
    if first_ids[-1] >= 1 << 32:
        raise ValueError("more than 2^32 different words")

    def pairs(column):
        known = _arrays(folder, bits, first_ids)
        for hashes, _, _ in _tokens(column):
            ids = known.ids(np.r_[END, hashes])
            yield _pair_keys(ids[:-1], ids[1:])

    def save_pairs(table):
        """Store a shard of pairs; send on what it adds to the figures of each word."""
        shard, keys, counts = _merged(table)
        _save(folder, f"pairs-{shard}", keys)
        _save(folder, f"pair_counts-{shard}", counts.astype(np.float32))
        pair = _unmix(keys)
        before, after = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ids, codes = np.unique(np.r_[before, after], return_inverse=True)
        figures = np.zeros((len(ids), 4), dtype=np.uint32)
        np.add.at(figures, (codes[: len(before)], np.minimum(counts, 3) - 1), 1)
        np.add.at(figures, (codes[len(before) :], 3), 1)
        bounds = np.searchsorted(ids, first_ids)
        parts = [(s, a, b) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        of_counts = _counts_of_counts(counts)
        return pa.table(
            {
                "shard": pa.array([s for s, _, _ in parts], pa.int32()),
                "ids": pa.array([(ids[a:b] - first_ids[s]).astype(np.uint32).tobytes() for s, a, b in parts], pa.binary()),
                "figures": pa.array([np.ascontiguousarray(figures[a:b].T).tobytes() for s, a, b in parts], pa.binary()),
                **{k: pa.array([v if i == 0 else 0 for i in range(len(parts))], pa.int64()) for k, v in of_counts.items()},
            }
        )

    def save_figures(table):
        shard = table["shard"][0].as_py()
        total = np.zeros((first_ids[shard + 1] - first_ids[shard], 4), dtype=np.int64)
        for ids, figures in zip(table["ids"], table["figures"]):
            total[np.frombuffer(ids.as_buffer(), np.uint32)] += np.frombuffer(figures.as_buffer(), np.uint32).reshape(4, -1).T
        _save(folder, f"figures-{shard}", total.astype(np.uint32))
        of_words = _counts_of_counts(total[:, 3])
        row = {f"pair_n{k}": int(np.sum(table[f"n{k}"].to_numpy())) for k in (1, 2, 3, 4)}
        row |= {f"word_{k}": v for k, v in of_words.items()} | {"pairs": int(total[:, 3].sum()), "more": int((total[:, 3] > 2).sum())}
        return pa.table({k: [v] for k, v in row.items()})

    names = [f"{kind}_n{k}" for kind in ("pair", "word") for k in (1, 2, 3, 4)] + ["pairs", "more"]
    figures = (
        texts.mapInArrow(_count(pairs, bits), BLOCK)
        .groupBy("shard")
        .applyInArrow(save_pairs, "shard int, ids binary, figures binary, n1 long, n2 long, n3 long, n4 long")
        .groupBy("shard")
        .applyInArrow(save_figures, ", ".join(f"{name} long" for name in names))
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
        .first()
    )
    of_pairs = discounts([figures[f"pair_n{k}"] for k in (1, 2, 3, 4)])
    of_words = discounts([figures[f"word_n{k}"] for k in (1, 2, 3, 4)])
    taken = of_words[1] * figures["word_n1"] + of_words[2] * figures["word_n2"] + of_words[3] * figures["more"]
    return Model(
        folder, bits, first_ids, sum(row.tokens for row in sizes.values()), of_pairs, of_words,
        figures["pairs"], taken / figures["pairs"] if figures["pairs"] else 1.0,
    )


def _log_probabilities(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Base-10 log probability of each token after the one before, and each token's training count."""
    known = _arrays(model.folder, model.bits, model.first_ids)
    ids = known.ids(np.r_[END, hashes])
    distinct, codes = np.unique(ids, return_inverse=True)
    seen = distinct != UNKNOWN
    counts, figures = np.zeros(len(distinct)), np.zeros((len(distinct), 4))
    counts[seen] = known.of_words("counts", np.int64, distinct[seen])[:, 0]
    figures[seen] = known.of_words("figures", np.uint32, distinct[seen], 4)
    of_words = np.array(model.word_discounts)
    before = figures[:, 3]
    word = (before - of_words[np.minimum(before, 3).astype(int)]) / max(model.word_pairs, 1) + model.word_share / (model.vocabulary + 1)
    left = np.ones(len(distinct))
    left[seen] = figures[seen, :3] @ np.array(model.pair_discounts[1:]) / counts[seen]

    first, second = codes[:-1], codes[1:]
    both = np.flatnonzero(seen[first] & seen[second])
    pair_codes, pairs = pd.factorize(_pair_keys(distinct[first[both]], distinct[second[both]]))
    together = np.zeros(len(pairs))
    for shard, which, at in known.find("pairs", pairs):
        together[which] = known.get("pair_counts", shard, np.float32)[at]
    together = together[pair_codes]
    chance = left[first] * word[second]
    chance[both] += (together - np.array(model.pair_discounts)[np.minimum(together, 3).astype(int)]) / counts[first[both]]
    return np.log10(chance), counts[second]


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """Score every text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

    ``score`` is the model's base-10 log probability of the text with its end mark,
    ``base_score`` that of single words with 0.5 added to each count. A null text is
    an empty one. Rows that repeat or lack an id are scored like any other.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for hashes, bounds, n in _tokens(batch.column(1)):
                scores, counts = _log_probabilities(model, hashes)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                rows.append([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (counts > 0).astype(np.int64)[None]), np.add.reduceat(base, bounds[:-1]), np.add.reduceat(scores, bounds[:-1])])
            columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0)] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
