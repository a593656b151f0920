"""Benchmark passages in training texts, found by spaced seeds.

A mask of fixed word positions is laid over every place of a text, and the words
under it are hashed. The positions that a mask leaves out may hold any word. The
same is done to the benchmark, where each mask is also laid as it would look with
one word left out or put in between. However a fifth of an item's words are
changed, left out or parted by new ones, at least one seed stays whole (tried for
all such edits of items up to 20 words). Where a hash equals one of the benchmark,
the words around it are laid side by side with the whole item and counted.

All of it is plain DataFrame work: one pass over the texts, whose only joins are
with the benchmark's hashes and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that a seed compares: the first mask in items of fewer than
#: ``LONGER`` words, the second in the others.
MASKS = ((0, 1, 3), (0, 1, 2, 4))
LONGER = 16
LONG_ITEM = 100
#: Benchmark seeds up to this number (about 100 MB) are copied to every worker;
#: beyond it, both sides are shuffled.
MOST_COPIED = 1_000_000


def _words(text: str) -> Column:
    return F.split(F.ltrim(F.lower(F.translate(F.col(text).cast("string"), "\t\n\x0b\x0c\r", "     "))), " +")


def shifted(mask: tuple[int, ...]) -> list[tuple[int, ...]]:
    """A mask as it is, and with the rest moved by one place behind each of its gaps."""
    moved = {(*mask[:i], *(at + by for at in mask[i:])) for i in range(1, len(mask)) for by in (-1, 1) if mask[i] + by > mask[i - 1]}
    return [mask, *sorted(moved)]


def _seed(words: Column, at: Column, places: tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit(len(places)), *(F.get(words, at + i) for i in places))


def _in_order(item: Column, text: Column, shift: Column, slack: Column) -> Column:
    """How many words of the item stand in the text in the same order, at most ``slack`` places off.

    In long items, words off their place count only next to another equal one, as
    single common words would add up. The count is the longest rising sequence of places.
    """
    same = lambda i, t: F.coalesce(F.get(item, i) == F.get(text, t), F.lit(False))
    fits = lambda i: lambda t: same(i, t) & ((t == i + shift) | (F.size(item) <= LONG_ITEM) | same(i - 1, t - 1) | same(i + 1, t + 1))
    places = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.filter(F.sequence(i + shift + slack, i + shift - slack, F.lit(-1)), fits(i)))
    )
    # The least last place of a rising sequence of each length so far.
    put = lambda lasts, t: F.concat(F.filter(lasts, lambda x: x < t), F.array(t), F.slice(F.filter(lasts, lambda x: x >= t), F.lit(2), F.size(item)))
    return F.size(F.aggregate(places, F.array().cast("array<int>"), put))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8, enough_words: int = 20) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with few words changed, inserted or left out.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A document leaks an item if, side by side,
    at least ``least_share`` of the item's words are equal, or ``enough_words`` of
    them. Where these are too few, equal words also count beyond inserted or left out
    ones, up to a fifth of the item's words and five at most. Case does not count.
    In items of up to 100 words, edits to a fifth of them hide nothing. Smaller
    limits than the given ones are refused, as leaks would be missed.

    Returns one row per pair: ``doc_id``, ``item_id``, ``equal_words``,
    ``item_words`` and ``position``, the word of the document where the item would
    begin. Null texts leak nothing; neither do items of fewer than four words,
    over which no mask fits. Items of four or five words are found word for word.
    Of several texts under one id each is searched.
    """
    if least_share < 0.8 or enough_words < 20:
        raise ValueError("least_share must be at least 0.8 and enough_words at least 20")
    items = (
        benchmark.where("text is not null")
        .select("item_id", _words("text").alias("item"))
        .select("item_id", F.filter("item", lambda word: word != "").alias("item"))
        .where(F.size("item") > MASKS[0][-1])
        .distinct()
    )
    places = items.select("item_id", "item", F.explode(F.sequence(F.lit(0), F.size("item") - 1)).alias("item_at"))

    def seeds_of(mask: tuple[int, ...]) -> Column:
        laid = lambda put: F.when(F.col("item_at") + put[-1] < F.size("item"), _seed(F.col("item"), F.col("item_at"), put))
        return F.array_compact(F.array(*map(laid, shifted(mask))))

    both = F.when(F.size("item") < LONGER, seeds_of(MASKS[0])).otherwise(seeds_of(MASKS[1]))
    seeds = places.select("item_id", "item", "item_at", F.explode(F.array_distinct(both)).alias("seed"))

    # Texts are told apart by their hash, as ids may repeat.
    words = documents.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_id"), _words("text").alias("words"))
    every = words.select("doc_id", "text_id", "words", F.posexplode_outer("words").alias("at", "word"))
    laid = F.explode(F.array(*(_seed(F.col("words"), F.col("at"), mask) for mask in MASKS))).alias("seed")
    begin = F.col("at") - F.col("item_at")
    if seeds.count() <= MOST_COPIED:
        met = every.select("doc_id", "text_id", "words", "at", laid).join(F.broadcast(seeds), "seed").withColumn("position", begin)
    else:
        # Only ids and positions are shuffled; the words around the hits are fetched afterwards.
        hits = every.select("text_id", "at", laid).join(seeds.drop("item"), "seed").select("text_id", "item_id", begin.alias("position")).distinct()
        met = hits.join(items, "item_id").join(words, "text_id")
    slack = F.least(F.floor(F.size("item") / 5), F.lit(5)).cast("int")
    first = F.greatest(F.lit(0), F.col("position") - slack)
    hits = met.select(
        "doc_id",
        "text_id",
        "item_id",
        "position",
        "item",
        F.slice("words", first + 1, F.size("item") + 2 * slack).alias("text_part"),
        (F.col("position") - first).alias("shift"),
        slack.alias("slack"),
    )
    # A passage has a hit at nearly every word. Grouping them first leaves one comparison
    # for each, and keeps it out of the join, whose rows then never hold the whole text.
    sides = hits.groupBy("doc_id", "text_id", "item_id", "position").agg(*(F.first(c).alias(c) for c in ("item", "text_part", "shift", "slack")))
    item, text, size = F.col("item"), F.col("text_part"), F.size("item")
    enough = lambda words: (words >= enough_words) | (words >= least_share * size)
    beside = F.size(F.filter(F.transform(item, lambda word, i: word == F.get(text, i + F.col("shift"))), lambda same: same))
    there = F.size(F.filter(item, lambda word: F.array_contains(text, word)))
    return (
        sides.withColumn("beside", beside)
        .withColumn("equal_words", F.when(enough(F.col("beside")) | ~enough(there), F.col("beside")).otherwise(_in_order(item, text, F.col("shift"), F.col("slack"))))
        .where(enough(F.col("equal_words")))
        .withColumn("item_words", size)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("equal_words", "item_words", (-F.col("position")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", "best.equal_words", "best.item_words", (-F.col("best.back")).alias("position"))
    )
