"""The operators over whole tables: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_pairs, collocations, decontamination, embedding_dedup, interpolation, nearest, packing, quality, simhash, token_files,
    toxicity,
)

END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The part of the documents that a doc_id belongs to, of ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def unsigned_crc32(packed: str) -> Column:
    return F.crc32(F.col(packed)).cast("long")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token-id files, read them back and give each one's place and checksum."""
    manifest = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", unsigned_crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, among all vectors."""
    vectors = table(spark, folder, "embeddings")
    index = nearest.build_index(vectors, neighbours=5)
    return nearest.nearest_neighbours(index, vectors.filter(F.col("vec_id") % 50 == 0), neighbours=5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_labels(spark: SparkSession, folder: str, label: str, training: Column) -> DataFrame:
    return table(spark, folder, "labels").filter(training).select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, folder: str, docs: DataFrame | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ones, with the columns ``keep``."""
    docs = table(spark, folder, "documents") if docs is None else docs
    scored = toxicity.toxicity_scores(docs, training_labels(spark, folder, "toxic", fold(3) != 1), keep=keep)
    return scored.select("doc_id", *keep, (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), *toxicity.CLAUSES)


def quality_scores(spark: SparkSession, folder: str, docs: DataFrame | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones, with the columns ``keep``."""
    docs = table(spark, folder, "documents") if docs is None else docs
    scored = quality.quality_scores(docs, training_labels(spark, folder, "quality", fold(5) != 0), keep=keep)
    return scored.select("doc_id", *keep, (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, with counts from six sevenths of the documents."""
    scored = interpolation.interpolated_scores(table(spark, folder, "documents"), training=fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, one row per piece."""
    docs = table(spark, folder, "documents") if docs is None else docs
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, length=2048)
    return pieces.select("doc_id", "start", "length", unsigned_crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "begins", "ends")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, and its group."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that occur in benchmark items, in runs of ten, and a digest of these items."""
    found = decontamination.contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    scored = collocations.collocations(table(spark, folder, "documents"), least=30, absorbed_percent=80)
    return collocations.best_collocations(scored, 2000).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
