"""Passages that occur more than once in a corpus, found by super-k-mers.

A window is a fixed number of consecutive words. Each window has a minimiser:
the smallest hash of the short word runs inside it. Consecutive windows mostly
share one, so they travel together, as one packed string of word hashes, to the
bucket of that minimiser. Equal windows always meet there, and sorting a
bucket's windows tells exactly which of them repeat.

Two things keep the shuffle small and even:

* Runs whose minimiser occurs once cannot hold a repeated window. Only their
  positions are counted, their words never travel.
* A minimiser of very many runs is dealt to several buckets. Windows that
  repeat within a bucket are settled there; the first of each kind meets its
  kind from the other buckets in a second, by then even, exchange.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from citystream.llm.scratch import settle
from citystream.llm.words import chain, words

#: Words of the runs of which a window's minimiser is the smallest.
MINIMISER_WORDS = 8
#: Packed words that a bucket holds on average, and runs of one minimiser in it.
BUCKET_WORDS = 500_000
BUCKET_RUNS = 2_000
LEAST_BUCKETS = 64


def _at_most_two(batches):
    """The rows of a task without the third and later ones of each key: two copies show that all in them repeats."""
    seen = Counter()
    for batch in batches:
        wanted = []
        for key in batch.column(0).to_pylist():
            seen[key] += 1
            wanted.append(seen[key] <= 2)
        yield batch if all(wanted) else batch.filter(pa.array(wanted, pa.bool_()))


def _window_minimisers(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, the smallest hash of its short runs, and where it first stands.

    With the place, a text that repeats itself has a new minimiser at every turn.
    """
    short = min(MINIMISER_WORDS, window)
    every = chain(hashes, short)
    place, width, reach = np.arange(len(every)), 1, window - short + 1
    while width < reach:
        step = min(width, reach - width)
        left, right = place[:-step], place[step:]
        place = np.where(every[right] < every[left], right, left)
        width += step
    return every[place], place


def _runs(window: int):
    """Where windows follow each other with one minimiser at one place."""

    def run(batches):
        for batch in _at_most_two(batches):
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for group in words(batch.column(1)):
                if len(group.hashes) < window:
                    continue
                least, place = _window_minimisers(group.hashes, window)
                text = np.repeat(np.arange(len(group.rows)), np.diff(group.first))
                within = text[: len(least)] == text[window - 1 :]
                starts = np.flatnonzero(within)
                if not len(starts):
                    continue
                least, place, text = least[starts], place[starts], text[starts]
                edge = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
                own = text[edge]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least[edge].view(np.int64)),
                        pa.array(keys[group.rows.start + own]),
                        pa.array((starts[edge] - group.first[own]).astype(np.int64)),
                        pa.array(np.diff(np.r_[edge, len(starts)]).astype(np.int64)),
                    ],
                    names=["minimiser", "doc_key", "start", "windows"],
                )

    return run


def _packed(window: int):
    """The word hashes of the runs named for each text, as one string each."""

    def run(batches):
        for batch in _at_most_two(batches):
            keys, spans = batch.column(0), batch.column(2)
            for group in words(batch.column(1)):
                rows = []
                for i, row in enumerate(group.rows):
                    own = group.hashes[group.of(i)]
                    for span in spans[row].as_py():
                        packed = own[span["start"] : span["start"] + span["windows"] + window - 1].tobytes()
                        rows.append((span["minimiser"], span["bucket"], span["shared"], keys[row].as_py(), span["start"], packed))
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
                columns = zip(*rows) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["minimiser", "bucket", "shared", "doc_key", "start", "packed"],
                )

    return run


FOUND = "doc_key long, start long, stop long, kind long"


def _repeats_in_bucket(window: int):
    """Sort a bucket's windows. Repeated ones become spans of words; of windows whose
    minimiser has more buckets, the first of each kind also goes on, with its kind."""

    def run(table: pa.Table) -> pa.Table:
        packed = table["packed"].combine_chunks()
        joined = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint64)
        lengths = pc.binary_length(packed).to_numpy() // 8
        ends = np.cumsum(lengths)
        origin = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(joined))
        inside = at + window <= ends[origin]
        origin, at = origin[inside], at[inside]
        position = table["start"].to_numpy()[origin] + at - (ends - lengths)[origin]
        windows = chain(joined, window)[at] ^ table["minimiser"].to_numpy().view(np.uint64)[origin]
        _, first, code, count = np.unique(windows, return_index=True, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[code] > 1)
        edge = np.flatnonzero(np.r_[True, (np.diff(position[again]) != 1) | (np.diff(origin[again]) != 0)]) if len(again) else again
        last = np.r_[edge[1:], len(again)] - 1 if len(again) else edge
        shared = first[table["shared"].to_numpy(zero_copy_only=False)[origin[first]]]
        keys = table["doc_key"].to_numpy()
        spans = pa.table(
            {
                "doc_key": np.r_[keys[origin[again[edge]]], keys[origin[shared]]],
                "start": np.r_[position[again[edge]], position[shared]],
                "stop": np.r_[position[again[last]], position[shared]] + window,
                "kind": pa.array(
                    np.r_[np.zeros(len(edge), np.int64), windows[shared].view(np.int64)],
                    mask=np.r_[np.ones(len(edge), bool), np.zeros(len(shared), bool)],
                ),
            }
        )
        return spans

    return run


def _cut(batches):
    """Remove the spans of words from each text, with the blanks after them."""
    for batch in batches:
        columns = {name: [] for name in ("n_words", "n_removed", "kept_text")}
        for group in words(batch.column(1)):
            raw = group.data.tobytes()
            for i, row in enumerate(group.rows):
                starts, n = group.starts[group.of(i)], int(group.first[i + 1] - group.first[i])
                columns["n_words"].append(n)
                spans = batch.column(2)[row].as_py()
                if not spans:
                    columns["n_removed"].append(0)
                    columns["kept_text"].append(batch.column(1)[row].as_py())
                    continue
                change = np.zeros(n + 1, dtype=np.int64)
                np.add.at(change, [span["start"] for span in spans], 1)
                np.add.at(change, [span["stop"] for span in spans], -1)
                kept = np.cumsum(change)[:n] == 0
                edges = np.flatnonzero(np.diff(np.r_[False, kept, False]))
                stops = np.r_[starts, group.ends[group.of(i)][-1]]
                columns["n_removed"].append(n - int(kept.sum()))
                columns["kept_text"].append(b"".join(raw[stops[a] : stops[b]] for a, b in zip(edges[::2], edges[1::2])).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(3), *(pa.array(v, t) for v, t in zip(columns.values(), (pa.int64(), pa.int64(), pa.string()))), *batch.columns[4:]],
            names=["doc_id", *columns, *batch.schema.names[4:]],
        )


def remove_repeated_passages(documents: DataFrame, window: int = 35, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word that lies in a window of words occurring more than once.

    ``documents`` needs ``doc_id`` (integer) and ``text``. Words are compared
    unchanged; all occurrences go, the first one too, and windows are judged on
    the text as given. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``: the text without the removed words and the blanks after each.
    The columns named in ``carry`` come along, which saves a join with all texts.

    Null texts have no words and stay null, and texts shorter than a window stay
    whole. Repeated rows are copies of each other, so both lose their text.
    """
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("doc_key"),
        F.col("text").cast("string").alias("text"),
        F.col("doc_id").cast("long").alias("doc_id"),
        *carry,
    )
    runs = settle(
        texts.select("doc_key", "text").mapInArrow(_runs(window), "minimiser long, doc_key long, start long, windows long"),
        "repeated-passages",
    )
    common = runs.groupBy("minimiser").agg(F.count("*").alias("runs")).where("runs > 1")
    likely = settle(runs.join(common, "minimiser"), "repeated-passages")
    packed_words = likely.agg(F.sum(F.col("windows") + (window - 1))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, packed_words // BUCKET_WORDS)
    parts = F.ceil(F.col("runs") / BUCKET_RUNS)
    part = F.pmod(F.xxhash64("doc_key", "start"), parts)
    spans = likely.groupBy("doc_key").agg(
        F.collect_set(
            F.struct(
                "minimiser", "start", "windows", (parts > 1).alias("shared"), F.pmod(F.xxhash64("minimiser", part), F.lit(buckets)).alias("bucket")
            )
        ).alias("spans")
    )
    strings = texts.join(spans, "doc_key").select("doc_key", "text", "spans").mapInArrow(
        _packed(window), "minimiser long, bucket long, shared boolean, doc_key long, start long, packed binary"
    )
    found = settle(strings.groupBy("bucket").applyInArrow(_repeats_in_bucket(window), FOUND), "repeated-passages")
    apart = found.where("kind is not null").groupBy("kind").agg(F.collect_list(F.struct("doc_key", "start", "stop")).alias("same"))
    covered = found.where("kind is null").select("doc_key", "start", "stop").union(apart.where("size(same) > 1").select(F.inline("same")))
    removed = covered.groupBy("doc_key").agg(F.collect_set(F.struct("start", "stop")).alias("removed"))
    own = [("doc_id", LongType()), ("n_words", LongType()), ("n_removed", LongType()), ("kept_text", StringType())]
    schema = StructType([*(StructField(*column) for column in own), *(texts.schema[name] for name in carry)])
    return texts.join(removed, "doc_key", "left").select("doc_key", "text", "removed", "doc_id", *carry).mapInArrow(_cut, schema)
