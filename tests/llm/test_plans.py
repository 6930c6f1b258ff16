"""Physical plans retain the properties that the operators rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seriesflow.llm import frames, near_duplicates, ordered_sets, queries


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame materialized during the test."""
    captured_plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, label):
        captured_plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    return captured_plans


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.source_mix, queries.secret_spans]
)
def test_native_operators_avoid_python_execution(spark, odd_corpus, plans, query):
    plans.append(get_executed_plan(query(spark, odd_corpus)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.infilled_documents,
    ],
)
def test_scoring_reads_text_once_without_shuffle(spark, odd_corpus, query):
    plan = get_executed_plan(query(spark, odd_corpus))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_secret_scan_searches_each_text_once(spark, odd_corpus):
    plan = get_executed_plan(queries.secret_spans(spark, odd_corpus))
    assert (
        "Exchange" not in plan
        and len(re.findall(r"regexp_extract_all\([^A]*AKIA", plan)) == 1
    )


def test_near_duplicate_removal_shuffles_text_once(spark, odd_corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = frames.read_table(session, odd_corpus, "documents")
    plan = get_executed_plan(
        corpus_pipeline.drop_near_duplicates(session, docs, odd_corpus)
    )
    # One shuffle for the documents, and one for the IDs to drop.
    assert len(re.findall(r"Exchange hashpartitioning\(_doc_id", plan)) == 2
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_mixing_counts_words_once_without_shuffling_text(spark, odd_corpus):
    docs = frames.read_table(spark, odd_corpus, "documents").select(
        "doc_id", "text", "source"
    )
    plan = get_executed_plan(corpus_pipeline.mix_sources(spark, docs, odd_corpus))
    assert plan.count("regexp_extract_all") == 1 and "hashpartitioning" not in plan


@pytest.fixture
def at_scale(spark):
    """Return a session with auto-broadcast joins disabled and a 1 KB skewed-partition threshold."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_skew_join_splits_postings_of_common_phrase(at_scale):
    signature = F.array(F.lit(7).cast("bigint"), F.xxhash64("id")).alias("signature")
    columns = (
        F.xxhash64("id").alias("key"),
        F.col("id").alias("doc_id"),
        F.lit(b"").alias("sketch"),
    )
    sets = frames.store(
        at_scale.range(0, 4_000, 1, 8).select(*columns, signature), "sets"
    )
    prefixes = near_duplicates._with_prefixes(sets, 1)
    assert len(prefixes.collect()) == 4_000 and "skew=true" in get_executed_plan(
        prefixes
    )


def test_skew_join_splits_postings_of_common_ngram(at_scale, monkeypatch):
    stored_dfs = {}
    original_store = ordered_sets.store

    def store_spy(df, label):
        return original_store(stored_dfs.setdefault(label, df), label)

    monkeypatch.setattr(ordered_sets, "store", store_spy)
    text = F.format_string("common own%d", "doc_id")
    docs = at_scale.range(0, 4_000, 1, 8).toDF("doc_id").withColumn("text", text)
    config = ordered_sets.JaccardConfig(1, 0.3)
    summaries = ordered_sets.summaries(docs, config)
    ordered_sets.ordered_sets(
        docs, summaries, ordered_sets.distinct_sets(summaries), config
    )
    assert len(stored_dfs["ordered-sets"].collect()) == 4_000
    assert "skew=true" in get_executed_plan(stored_dfs["ordered-sets"])
