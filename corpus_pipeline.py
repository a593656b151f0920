"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it
kept, and is written before the next one starts. All but the last return the
columns of ``documents`` and ``corpus_row``, which the first one gives to every row:
``doc_id`` may repeat or be null, so later stages tell rows apart by ``corpus_row``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm import benchmark_leaks, language_id, near_duplicates, packing, repeated_passages
from citystream.llm.scratch import settle
from citystream.plans.tables import read_table
from citystream.session import limit_batches

END_OF_TEXT = 50256


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with the number of their row for an id."""
    return docs.select(F.col("corpus_row").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents in which no language can be told: those without any letter.

    Where no document names its language there is nothing to learn from, and all
    with a letter stay.
    """
    limit_batches(spark)
    model = language_id.train(docs)
    numbered = docs.withColumn("corpus_row", F.monotonically_increasing_id())
    if not model.families:
        return numbered.where(F.col("text").rlike(r"\p{L}"))
    # Packed into one column, the document's other columns cannot clash with those of the result.
    others = F.struct(*(name for name in numbered.columns if name != "text"))
    found = language_id.identify_languages(numbered.select("text", others.alias("document")), model)
    own = [F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in numbered.columns]
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(own)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    limit_batches(spark)
    groups = near_duplicates.near_duplicates(_by_row(docs), shingle_words=5)
    others = groups.where("not kept").select(F.col("doc_id").alias("corpus_row"))
    return docs.join(others, "corpus_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; drop what is then empty."""
    limit_batches(spark)
    # Packed into one column, the document's other columns cannot clash with those of the result.
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("document")
    texts = docs.select(F.col("corpus_row").alias("doc_id"), "text", others)
    kept = repeated_passages.remove_repeated_passages(texts, window=35, carry=["document"])
    shorter, left = F.col("n_removed") > 0, F.col("kept_text")

    def own(name: str) -> Column:
        if name == "text":
            return left
        value = F.col("document").getField(name)
        return F.when(shorter, F.length(left).cast("long")).otherwise(value) if name == "n_chars" else value

    return kept.where(~shorter | (F.trim(left) != "")).select([own(name).alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    leaks = benchmark_leaks.find_leaks(_by_row(docs), read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("corpus_row")).distinct(), "corpus_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as pieces of documents with their token ids."""
    limit_batches(spark)
    return packing.pack_documents(docs, end_id=END_OF_TEXT, sequence_tokens=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
