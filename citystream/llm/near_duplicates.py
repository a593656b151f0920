"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and each document retains its smallest
values. Documents that retain the same value meet in that value's inverted
list, the union of two sketches estimates their similarity, and only pairs that
may reach the threshold are compared on their full shingle sets.

How large groups stay cheap:

* Documents with equal shingle sets are one class, represented by one of them.
* A class enters only the lists of its rarest retained values. Two sketches of
  similar documents have so many values in common that they must meet there,
  so frequent shingles and shared passages make no lists of unrelated texts.
* A list is first compared with one leader. Only members that this leaves
  apart are then compared with the rest of the list, so a list of n similar
  documents takes about n comparisons.
* The larger the collection, the more lists hold unrelated documents that share a
  rare shingle by chance. Sketches tell these apart, so their sets are never fetched.
* Where many members are nearly similar enough, that last comparison takes in
  all of them. Lists that share most members become one group, which is dealt to
  tasks in blocks; a task holds two blocks, and only links leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.llm.components import connected_components
from citystream.llm.scratch import settle
from citystream.llm.words import chain, words

#: Shingle hashes that a document retains.
SKETCH = 64
#: Sketches are a sample of the shingles. A similar pair is missed where the
#: sample strays by more than this many standard deviations (under 1 in 10^6 for
#: a pair just at the threshold, and far less above it).
DEVIATIONS = 5
#: Members of a block, and shingles of each that are compared there, by half of
#: their hashes. Longer sets are judged by as many of them; all that is found is
#: then compared in full.
BLOCK = 512
BLOCK_SHINGLES = 1024
#: So many equal halves may belong to different shingles (under 1 in 10^12 for more).
CHANCE = 2
#: Different shingles that a block looks at in one step.
STEP = 4096
#: Bits by document in the map of wanted ids; one in so many other texts is read in vain.
BITS_PER_ID = 16
#: Flipping this bit makes the signed order of stored values that of the hashes.
TOP_BIT = np.uint64(1 << 63)


def least_common(size: Column, union: Column) -> Column:
    """How many of ``size`` values sampled from a union of shingles two documents
    at the threshold of 0.8 have in common at the least."""
    left_out = F.greatest(union - size, F.lit(0)) / F.greatest(union - 1, F.lit(1))
    return F.floor(0.8 * size - DEVIATIONS * F.sqrt(0.16 * size * left_out))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words has one shingle of them all, one without words none.
    """
    for group in words(texts, lower=True):
        for i in range(len(group.rows)):
            own = group.hashes[group.of(i)]
            yield np.unique(chain(own, min(shingle_words, len(own)))) if len(own) else own


def _sketches(shingle_words: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([(s[:SKETCH] ^ TOP_BIT).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch"],
            )

    return run


def _full_sets(shingle_words: int):
    def run(batches):
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return run


def _half_sets(shingle_words: int):
    """The first half of each of a text's smallest shingle hashes, in the order of the hashes."""

    def run(batches):
        for batch in batches:
            sets = [(s[:BLOCK_SHINGLES] >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in shingle_sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], names=["node", "shingles"])

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group the documents whose word shingles overlap by at least the threshold.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Letters A-Z are compared without case. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links) and ``kept`` (true for that document alone).

    Thresholds below 80 are refused, as the lists would miss pairs. Null and
    empty texts link with nothing. Rows that repeat an id are one document. A
    row without id is in no group: its ``component_id`` is null and it is kept.
    """
    if not 80 <= similarity_percent <= 100:
        raise ValueError("similarity_percent must lie between 80 and 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = settle(
        texts.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, digest binary, sketch array<long>"),
        "near-duplicates",
    )
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = settle(
        known.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
        ),
        "near-duplicates",
    )

    lists = settle(_rare_lists(classes), "near-duplicates")
    leaders = lists.groupBy("value").agg(F.min_by("node", F.xxhash64("node", "value")).alias("leader"))
    led = lists.join(leaders, "value")
    first = _verified(led.select(F.col("leader").alias("a"), F.col("node").alias("b")), classes, texts, shingle_words, similarity_percent)
    found = settle(first, "near-duplicates")
    parts = connected_components(found)

    part = lambda column: F.coalesce("component", column)
    placed = led.join(parts, led.node == parts.node, "left").select("value", "leader", led.node, "n", part(led.node).alias("part"))
    of_leader = parts.select(F.col("node").alias("leader"), F.col("component").alias("leader_component"))
    placed = settle(
        placed.join(of_leader, "leader", "left").withColumn("apart", F.col("part") != F.coalesce("leader_component", "leader")),
        "near-duplicates",
    )
    left = _apart_links(placed, classes, texts, shingle_words, similarity_percent)
    more = settle(_verified(left, classes, texts, shingle_words, similarity_percent), "near-duplicates")
    groups = parts if more.isEmpty() else connected_components(found.union(more))

    same = known.select("doc_id", "digest").join(classes.select("digest", "node"), "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    named = same.join(groups, same.b == groups.node, "left").groupBy(F.col("a").alias("doc_id")).agg(F.min(F.coalesce("component", "b")).alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(named, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _rare_lists(classes: DataFrame) -> DataFrame:
    """``(value, node, n)``: the inverted lists of each class's rarest retained values.

    Of two sketches of m values with at least c in common, the m - c + 1 values
    that come first in any shared order overlap; here that order is by frequency.
    Where every possible partner is retained whole, c is exact.
    """
    retained = classes.select("node", "n", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("frequency", "value"))
    alone = F.col("m") - F.count("*").over(Window.partitionBy("node"))
    whole = F.col("n") <= int(0.8 * SKETCH)
    common = F.when(whole, F.ceil(F.col("n") * 4 / 5)).otherwise(least_common(F.col("m"), 1.25 * F.col("n")))
    first = F.col("m") - common + 1
    return (
        retained.join(shared, "value")
        .select("value", "node", "n", rank.alias("rank"), alone.alias("alone"), first.alias("first"))
        .where("alone + rank <= first")
        .select("value", "node", "n")
    )


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of ``nodes(node)``, which must be cheap to read twice, and a few others.

    Only a bitmap of hashed ids goes to the tasks that read the texts, so the
    texts need no shuffle to be found.
    """
    bits = BITS_PER_ID * max(1, nodes.count())
    place = lambda column: F.pmod(F.xxhash64(F.col(column)), F.lit(bits)) + 1
    maps = (
        nodes.select(place("node").alias("place"))
        .select(F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    placed = texts.withColumn("bucket", F.bitmap_bucket_number(place("doc_id"))).withColumn("bit", F.bitmap_bit_position(place("doc_id")).cast("int"))
    is_set = "cast(conv(hex(substr(bitmap, bit div 8 + 1, 1)), 16, 10) as int) & shiftleft(1, bit % 8) != 0"
    return placed.join(F.broadcast(maps), "bucket").where(is_set).select("doc_id", "text")


def _halves(column: str) -> Column:
    """The first half of each stored value, which keeps the order of the hashes."""
    return F.transform(column, lambda value: F.shiftright(value, 32).cast("int"))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketches = classes.select("node", "n", _halves("sketch").alias("sketch"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b"))
    likely = settle(
        pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a")
        .join(sketches.toDF("b", "n_b", "sketch_b"), "b")
        .where(F.lit(100) * F.least("n_a", "n_b") >= F.lit(percent) * F.greatest("n_a", "n_b"))
        .where(shared >= least_common(F.size(union), (F.col("n_a") + F.col("n_b")) / 1.8))
        .select("a", "b"),
        "near-duplicates",
    )
    nodes = likely.select(F.col("a").alias("node")).union(likely.select("b"))
    sets = _texts_of(texts, nodes).mapInArrow(_full_sets(shingle_words), "node long, shingles array<long>")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(sets.toDF("a", "shingles_a"), "a")
        .join(sets.toDF("b", "shingles_b"), "b")
        .where(F.lit(100) * both >= F.lit(percent) * (F.size("shingles_a") + F.size("shingles_b") - both))
        .select("a", "b")
        .distinct()
    )


def _apart_links(placed: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the members of a list that its leader left apart and the rest of the list.

    Of several links from one member into the same connected part, one is given.
    """
    lists = placed.groupBy("value").agg(F.max("apart").alias("open"), F.min(F.struct(F.xxhash64("node"), "node")).alias("home")).where("open")
    members = placed.join(lists, "value").groupBy(F.col("home.node").alias("home"), "node").agg(
        F.first("n").alias("n"), F.first("part").alias("part"), F.max("apart").alias("apart")
    )
    members = settle(members, "near-duplicates")
    sketches = classes.select("node", _halves("sketch").alias("shingles"))
    close = _dealt(members, sketches).mapInArrow(_close_in_blocks(percent), "home long, node long, n long, part long, apart boolean")
    members = settle(
        close.groupBy("home", "node").agg(F.first("n").alias("n"), F.first("part").alias("part"), F.max("apart").alias("apart")),
        "near-duplicates",
    )
    sets = _texts_of(texts, members.select("node")).mapInArrow(_half_sets(shingle_words), "node long, shingles array<int>")
    # Rows that repeat an id are one document, as in the classes.
    sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
    return _dealt(members, sets).mapInArrow(_links_in_blocks(percent), "a long, b long")


def _dealt(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members with their shingles, in blocks in which each one left apart meets every other once."""
    sizes = members.groupBy("home").agg(F.ceil(F.count_if("apart") / BLOCK).alias("across"), F.ceil(F.count("*") / BLOCK).alias("down"))
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    sized = members.join(sizes, "home")
    row = ["home", "node", "n", "part"]
    seekers = sized.where("apart").select(*row, own("across").alias("i"), every("down").alias("j"), F.lit(True).alias("seeks"), F.lit(False).alias("listed"))
    others = sized.select(*row, every("across").alias("i"), own("down").alias("j"), F.lit(False).alias("seeks"), F.lit(True).alias("listed"))
    # A member may meet the others of a block in both roles, but brings its shingles once.
    roles = seekers.union(others).groupBy(*row, "i", "j").agg(F.max("seeks").alias("seeks"), F.max("listed").alias("listed"))
    dealt = roles.join(sets, "node").repartition("home", "i", "j").sortWithinPartitions("home", "i", "j")
    return dealt.select("home", "i", "j", "node", "n", "part", "seeks", "listed", "shingles")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``(home, i, j)``, which arrive in order."""
    held, key = [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)] if batch.num_rows else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if held and key != tuple(keys[:, start]):
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(keys[:, start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _common(sets: pa.ChunkedArray, seeks: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """How many shingles each seeking row has in common with each listed one."""
    sets = sets.combine_chunks()
    owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    _, code, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    found = np.zeros((seeks.sum(), listed.sum()), dtype=np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, STEP):
        part = slice(*np.searchsorted(code, [first, first + STEP]))
        has = np.zeros((len(sets), STEP), dtype=np.float32)
        has[owner[part], code[part] - first] = 1
        found += has[seeks] @ has[listed].T
    return found


def _likely(block: pa.Table, percent: int, retained: int) -> tuple[np.ndarray, np.ndarray]:
    """Which seeking and listed rows may be linked, and which of these surely are.

    The rows bring as many of their smallest shingles as ``retained`` says.
    """
    n, part, seeks, listed = (block.column(name).to_numpy() for name in ("n", "part", "seeks", "listed"))
    common = _common(block.column("shingles"), seeks, listed)
    a, b = n[seeks][:, None], n[listed][None, :]
    whole = np.maximum(a, b) <= retained
    # Of longer sets, as many values of their union are a sample.
    size, union = np.minimum(retained, a + b - common), (a + b) / 1.8
    spread = np.sqrt(0.16 * size * np.maximum(union - size, 0) / np.maximum(union - 1, 1))
    links = np.where(whole, 100 * common >= percent * (a + b - common), common >= np.floor(0.8 * size - DEVIATIONS * spread))
    links &= part[seeks][:, None] != part[listed][None, :]
    return links, whole & (100 * (common - CHANCE) >= percent * (a + b - common + CHANCE))


def _close_in_blocks(percent: int):
    """The members that may have a link, judged by their sketches."""

    def run(batches):
        for block in _blocks(batches):
            seeks, listed = block.column("seeks").to_numpy(), block.column("listed").to_numpy()
            if not seeks.any() or not listed.any():
                continue
            links, _ = _likely(block, percent, SKETCH)
            rows = np.union1d(np.flatnonzero(seeks)[links.any(axis=1)], np.flatnonzero(listed)[links.any(axis=0)])
            if len(rows):
                found = block.select(["home", "node", "n", "part", "seeks"]).take(pa.array(rows))
                yield from found.rename_columns(["home", "node", "n", "part", "apart"]).combine_chunks().to_batches()

    return run


def _links_in_blocks(percent: int):
    def run(batches):
        for block in _blocks(batches):
            node, part, seeks, listed = (block.column(name).to_numpy() for name in ("node", "part", "seeks", "listed"))
            if not seeks.any() or not listed.any():
                continue
            links, sure = _likely(block, percent, BLOCK_SHINGLES)
            x, y = np.nonzero(links)
            sure = sure[x, y]
            _, once = np.unique(np.stack([x, np.where(sure, part[listed][y], node[listed][y]), sure]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(node[seeks][x[once]]), pa.array(node[listed][y[once]])], names=["a", "b"])

    return run
