"""Pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
`labels` and `benchmark` tables. Every stage except the last returns rows of `docs` with their
columns unchanged. Null text is treated as empty, null sources are grouped as one source, and empty
input produces empty output. Very long texts are never truncated: each is processed in its own
batch, so a task needs roughly 20 times the text's size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import queries
from seriesflow.llm.decontamination import remove_contaminated
from seriesflow.llm.frames import (
    count_words,
    unique_column_name,
    null_to_empty,
    read_table,
    store,
)
from seriesflow.llm.mixing import assign_cyclic_weights, sample_mix
from seriesflow.llm.near_duplicates import remove_near_duplicates
from seriesflow.llm.sharding import assign_shards
from seriesflow.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop the documents it flags as toxic.

    A score of exactly 0.5 counts as toxic. Duplicate rows are kept or dropped together.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(*training_tables).remove_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest ID per group."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    A single match against any item is enough. Duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning each document zero to two times with its original ID.

    Every duplicate row counts towards its source's size. Duplicates share a sampling key, so they
    are all sampled the same number of times.
    """
    count_col = unique_column_name(docs)
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    counted_df = docs.withColumn(count_col, count_words("text"))
    n_words = F.col(count_col)
    key = queries.mixing_key(n_words)
    return sample_mix(
        counted_df, weights, n_words, key, queries.MIX_SHARE, queries.MAX_EPOCHS
    ).drop(count_col)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, overwriting any existing columns with those names.

    Rows with identical text, including duplicate rows, share a shard but get distinct slots.
    """
    size = queries.stored_size()
    group_key = null_to_empty("text")
    return assign_shards(docs, queries.N_SHARDS, size, group_key, F.col("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
