"""The language of a text, told first by family and then within the family.

Linear support vector machines decide between two classes at a time: first
between language families, then between the languages of the family found. A
text is seen as the frequencies of its three-byte sequences, letters A-Z folded
and other ASCII characters taken as blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from citystream.llm.scratch import settle
from citystream.llm.words import text_groups

UNDETERMINED = "und"
#: Language codes of each family; a code that is not listed is a family by itself.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "an ast ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Semitic": "am ar he mt",
}
FEATURES = 1 << 11
#: Texts whose features are held at once.
TEXTS_AT_ONCE = 1000

_FOLD = np.full(256, 0x20, dtype=np.uint32)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


class Duel(NamedTuple):
    """One machine: above zero speaks for ``one``, below for ``other``."""

    one: str
    other: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    """Languages by family, and the machines within each group of classes."""

    families: dict[str, list[str]]
    duels: dict[str, list[Duel]]


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


def _features(column: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """A row of unit length per text, the square roots of its sequence counts, and whether it has a letter A-Z."""
    for rows, data, offsets in text_groups(column, most=TEXTS_AT_ONCE):
        folded = _FOLD[data]
        out = np.zeros((len(rows), FEATURES), dtype=np.float32)
        if len(data) > 2:
            codes = ((folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]) * np.uint32(2654435761) >> np.uint32(21)
            codes[(folded[:-2] == 0x20) & (folded[1:-1] == 0x20)] = 0
            for i in range(len(rows)):
                out[i] = np.bincount(codes[offsets[i] : max(offsets[i], offsets[i + 1] - 2)], minlength=FEATURES)
        out[:, 0] = 0
        np.sqrt(out, out=out)
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
        latin = (folded >= 0x61) & (folded <= 0x7A)
        yield rows, out, np.array([latin[a:b].any() for a, b in zip(offsets, offsets[1:])], dtype=bool)


def _feature_rows(batches):
    for batch in batches:
        for rows, found, _ in _features(batch.column(1)):
            flat = pa.array(found.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, FEATURES, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start : rows.stop], lists], names=["lang", "features"])


def _duel(samples: DataFrame, column: str, one: str, other: str) -> Duel:
    labelled = samples.where(F.col(column).isin(one, other)).select("features", (F.col(column) == one).cast("double").alias("label"))
    fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False, aggregationDepth=2).fit(labelled)
    return Duel(one, other, fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept))


def train(documents: DataFrame, texts_per_language: int = 300) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``texts_per_language`` different texts each.

    The sample is the texts whose hashes are smallest, so it does not depend on
    their order. Rows without text or language are left out. With one language
    there is nothing to tell apart; with none, every text is undetermined.
    """
    known = documents.where("text is not null and lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    order = F.xxhash64("text")
    ranked = known.select("lang", order.alias("order")).distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    limits = ranked.where(F.col("rank") <= texts_per_language).groupBy("lang").agg(F.max("order").alias("last")).collect()
    if not limits:
        return LanguageModel({}, {})
    languages = sorted(row.lang for row in limits)
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    duels: dict[str, list[Duel]] = {}
    if len(languages) > 1:
        last = F.create_map(*(F.lit(x) for row in limits for x in (row.lang, row.last)))
        chosen = known.where(order <= last[F.col("lang")]).dropDuplicates(["lang", "text"])
        family = F.create_map(*(F.lit(x) for language in languages for x in (language, family_of(language))))
        samples = settle(chosen.mapInArrow(_feature_rows, "lang string, features array<float>"), "language-id")
        samples = samples.select("lang", family[F.col("lang")].alias("family"), array_to_vector("features").alias("features")).cache()
        duels[""] = [_duel(samples, "family", *pair) for pair in combinations(sorted(families), 2)]
        for name, members in families.items():
            duels[name] = [_duel(samples, "lang", *pair) for pair in combinations(members, 2)]
        samples.unpersist()
    return LanguageModel(families, duels)


def _decide(classes: list[str], duels: list[Duel], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class whose worst duel goes best, and how sure that duel is (0 to 1)."""
    worst = np.full((len(features), len(classes)), np.inf)
    for one, other, weights, intercept in duels:
        margin = features @ weights + intercept
        for name, own in ((one, margin), (other, -margin)):
            k = classes.index(name)
            worst[:, k] = np.minimum(worst[:, k], own)
    best = worst.argmax(axis=1)
    return best, 1 / (1 + np.exp(-3 * np.minimum(worst[np.arange(len(best)), best], 10)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole ``text`` alone.

    A text that is null or has no letter is ``und`` with a score of 0. Columns of
    these two names are replaced, all others stay.
    """
    families = sorted(model.families)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            languages, scores = [], []
            for rows, features, latin in _features(texts):
                found = np.full(len(rows), UNDETERMINED, dtype=object)
                sure = np.zeros(len(rows))
                if families:
                    family, family_score = _decide(families, model.duels.get("", []), features)
                    for k in np.unique(family):
                        own = np.flatnonzero(family == k)
                        members = model.families[families[k]]
                        language, score = _decide(members, model.duels.get(families[k], []), features[own])
                        found[own] = np.array(members, dtype=object)[language]
                        sure[own] = family_score[own] * score
                for i in np.flatnonzero(~latin):
                    if not any(map(str.isalpha, texts[rows.start + int(i)].as_py() or "")):
                        found[i], sure[i] = UNDETERMINED, 0.0
                languages.append(found)
                scores.append(sure)
            names = [n for n in batch.schema.names if n not in ("lang_pred", "score")]
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            joined = [np.concatenate(x) if x else np.empty(0) for x in (languages, scores)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(joined[0], pa.string()), pa.array(joined[1], pa.float64())], names=[*names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)
