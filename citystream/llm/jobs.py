"""Ready-made jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm import (
    benchmark_leaks,
    centroids,
    language_id,
    language_model,
    license_scan,
    metric_tree,
    near_duplicates,
    packing,
    repeated_passages,
    simhash,
    spelling,
    token_files,
    web_archive,
)
from citystream.plans.tables import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _steps(embeddings: DataFrame) -> DataFrame:
    """Finite embeddings without nulls, in steps of 1/256."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, to settle which may be used for training."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest other embeddings of every fiftieth one, in steps of 1/256."""
    vectors = _steps(read_table(spark, data_dir, "embeddings"))
    return metric_tree.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, and list from them what each holds."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), end_id=2)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), end_id=1, sequence_tokens=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the captures read back from them."""
    files = web_archive.write_archives(read_table(spark, data_dir, "pages"), least_revisit_bytes=0)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, files))
    return captures.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out(4, 2).alias("held_out"))
    model = language_id.train(documents.where("not held_out"))
    return language_id.identify_languages(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of four fifths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.train(documents.where(~_held_out(5, 1)))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        _held_out(5, 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, which start at vectors picked by the checksum of their ids."""
    vectors = _steps(read_table(spark, data_dir, "embeddings")).where(F.size("vector") == 64)
    picked = vectors.select("vector", F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256).alias("draw")).orderBy("draw", "vector").limit(40)
    return centroids.cluster_vectors(vectors, picked.select(F.col("draw").alias("number"), "vector"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of all documents with the form that each is a variant of; one word in 199 loses a letter first."""
    return spelling.spelling_variants(spelling.count_words(read_table(spark, data_dir, "documents"), slip=199))
