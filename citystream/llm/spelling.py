"""Spelling variants: words of a corpus grouped around the form that most texts use.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Letters are first hashed to a few symbols. Near words then have reduced
forms that are at most one edit apart as well, and with so few symbols all
reduced words within one edit can be listed. Joining these lists with the
reduced vocabulary finds every near pair, and each is checked on the words
themselves.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.scratch import settle

#: Letters of a word in UTF-8, after A-Z have become a-z: a-z and U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Symbols to which letters are reduced. More of them make longer lists of edits, fewer make more words look alike.
SYMBOLS = 4
#: Distinct words that a task counts before it passes them on.
HELD = 500_000


def _batch(counts: Counter) -> pa.RecordBatch:
    words = pa.array(list(counts), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def _words(slip: int, shortest: int):
    """Count the words of whole texts; in one of ``slip`` words a letter is lost."""

    def run(batches):
        counts = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                if not text.is_valid:
                    continue
                seed = zlib.crc32(f"{doc.as_py() if doc.is_valid else ''}:".encode())
                for word, n in Counter(WORD.findall(text.as_buffer().to_pybytes().translate(LOWER))).items():
                    if slip and (chance := zlib.crc32(word, seed)) % slip == 0:
                        letters = word.decode()
                        lost = chance % len(letters)
                        word = (letters[:lost] + letters[lost + 1 :]).encode()
                    if len(word) >= shortest and (word.isascii() or len(word.decode()) >= shortest):
                        counts[word] += n
                if len(counts) > HELD:
                    yield _batch(counts)
                    counts.clear()
        yield _batch(counts)

    return run


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5, slip: int = 0) -> DataFrame:
    """``(word, n)``: the words of at least ``shortest`` letters with at least ``least`` occurrences.

    ``documents`` needs ``doc_id`` and ``text``. Only A-Z are lower-cased. With
    ``slip``, a letter is left out of every word of a document for which ``slip``
    divides the checksum of ``<doc_id>:<word>``, which plants slips of the pen; a
    null id counts as empty text. Null texts have no words.
    """
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_words(slip, shortest), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _reduced(word: str) -> bytes:
    return bytes((ord(letter) * 0x9E3779B1 >> 16) % SYMBOLS for letter in word)


def edits(word: bytes) -> set[bytes]:
    """``word`` and all words over the reduced alphabet that are one edit away from it."""
    symbols = [bytes([s]) for s in range(SYMBOLS)]
    found = {word}
    for i in range(len(word) + 1):
        head, tail = word[:i], word[i:]
        found.update(head + s + tail for s in symbols)
        if tail:
            found.add(head + tail[1:])
            found.update(head + s + tail[1:] for s in symbols)
    return found


def _keys(listed: bool):
    """Hashes of a word's reduced form, or of everything one edit around it."""

    def run(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            forms = [[_reduced(word)] if not listed else edits(_reduced(word)) for word in words]
            keys = pa.array([[xxhash.xxh3_64_intdigest(form) - (1 << 63) for form in own] for own in forms], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, "keys"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every pair of words that are exactly one edit apart, in both directions."""
    known = vocabulary.mapInArrow(_keys(False), "near string, near_n long, keys array<long>").select("near", "near_n", F.col("keys")[0].alias("key"))
    around = vocabulary.select("word").mapInArrow(_keys(True), "word string, keys array<long>").select("word", F.explode("keys").alias("key"))
    # Size estimates do not see how long the lists are, so the join is told to sort instead of sending one side everywhere.
    met = around.hint("merge").join(known, "key").where("word != near and abs(char_length(word) - char_length(near)) <= 1")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Lead every word to the form it is a variant of.

    ``vocabulary`` has distinct ``word``s with their number ``n``. A word's ``form``
    is its most frequent near word (the first in code-point order of several), if
    that occurs at least ``times`` as often; ``root`` is where following the forms
    ends, the word itself if it has none. ``n_near`` counts its near words and
    ``form_n`` is the form's number.
    """
    words = settle(vocabulary.select("word", "n"), "spelling")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    formed = form_n >= times * F.col("n")
    found = settle(
        words.join(best.hint("merge"), "word", "left").select(
            "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(formed, form_n).alias("form_n")
        ),
        "spelling",
    )
    # Each step doubles the length of the chains that are followed, and forms grow by at least ``times`` a step.
    ahead = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = settle(ahead.join(further.hint("merge"), "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling")
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return found.join(ahead.drop("moved").hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
