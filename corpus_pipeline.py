"""Turn a raw document table into a sharded training corpus.

Each stage reads what the one before it wrote:

1. ``drop_toxic`` removes documents that a severity model rates toxic.
2. ``drop_near_duplicates`` keeps one document of each near-duplicate group.
3. ``remove_benchmarks`` cuts out passages of evaluation items.
4. ``mix_to_weights`` repeats or thins out sources to reach target weights.
5. ``assign_shards`` adds the number of a shard of near-equal size.

``run`` applies them in order and returns the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.llm import decontaminate, mixing, sharding, simhash, toxicity
from spendlab.session import workspace
from spendlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected toxicity grade is nearer to clean than to toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_severity(docs, model)
    return scored.where(F.col(scored.columns[-1]) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group with near-equal fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; ``n_chars`` follows the shorter text."""
    clean = decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix of sources: a row for each time that a document is taken."""
    return mixing.repeat_documents(mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the number of their shard, 0 to 7."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read again."""
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
