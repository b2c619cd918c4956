"""Prepare a training corpus: filter, deduplicate, clean and pack the documents.

Each stage is a function of (spark, docs, data_dir). ``run`` writes what a stage
returns and reads it back for the next one, so a lost executor costs at most
the stage at hand. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import decontamination, jaccard_join, packing, queries, secret_novelty, toxicity
from tickvault.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    return toxicity.keep_harmless(docs, queries.toxicity_model(spark, data_dir), queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays.

    Documents are told apart by id and text, so different texts under one id are
    judged one by one, and a row given twice stays once.
    """
    known = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.jaccard_components(known, "_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = known.select("_row", "doc_id").groupBy("_row").agg(F.min("doc_id").alias("doc_id"), (F.count("*") > 1).alias("_repeated"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "_repeated"))
    kept = groups.join(ids, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row", "first._repeated")
    found = known.join(kept, "_row").select(*docs.columns, "_row", "_repeated")
    once = found.filter("NOT _repeated").unionByName(found.filter("_repeated").dropDuplicates(["_row"]))
    return once.select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go.

    Their ids are stored first. Spark then knows how few they are and sends them to
    the documents, instead of sorting all texts by id.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    path = new_work_dir(spark, "leaks")
    decontamination.find_benchmark_items(docs, items).select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document stays, with its secrets replaced by a mark."""
    cleaned = secret_novelty.redact_secrets(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_items", drop_benchmark_items),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns what the last one wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
