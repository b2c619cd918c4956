"""Corpus jobs over the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (compression_bands, decontamination, jaccard_join, language_kernel, lexical_search, packing,
                           prefix_bpe, secret_novelty, slot_sharding, token_store, toxicity)
from tickvault.session import new_work_dir

SHARDS = 40
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold for holding rows out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by known patterns and by novelty."""
    return secret_novelty.find_secrets(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    model = language_kernel.learn_languages(docs.filter(_fold(4) != 2))
    return language_kernel.identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents joined by near copies: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written token store."""
    path = new_work_dir(spark, "tokens")
    token_store.write_token_store(_table(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from two thirds of the labelled documents."""
    return toxicity.learn_toxicity(_table(spark, data_dir, "documents"),
                                   _table(spark, data_dir, "labels").filter(_fold(3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, and whether it is rejected for it."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the compression bands for every document."""
    return compression_bands.compression_quality(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token sequences of 4096 ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with near equal bytes in each."""
    slot_map = new_work_dir(spark, "slot-map")
    return (slot_sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS, slot_map)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids, and of the bytes they decode to."""
    path = tokenizer("byte_bpe_50k.tiktoken")
    encoded = _table(spark, data_dir, "documents").select("doc_id", prefix_bpe.encode_text("text", path).alias("ids"))
    return (encoded.withColumn("decoded", prefix_bpe.decode_ids("ids", path))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
