"""Queries that run each corpus operator on a corpus directory with production parameters.

The directory contains the Parquet tables `documents` (doc_id, text, source, lang), `benchmark`
(item_id, text), `labels` (doc_id, toxic, quality), `pages` (page_id, url) and `embeddings` (vec_id,
embedding). Large results, such as lists of spans or token ids, are also reported as digests so that
runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.class_model import ClassModel
from seriesflow.llm.decontamination import find_contamination
from seriesflow.llm.filter_audit import audit_filters, with_duplicate_flag
from seriesflow.llm.frames import (
    WORD_PATTERN,
    count_words,
    null_to_empty,
    read_table,
    store,
)
from seriesflow.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from seriesflow.llm.jaccard_join import JaccardJoin
from seriesflow.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    prose_quality,
    sampling_key,
)
from seriesflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from seriesflow.llm.neighbours import PermutationIndex
from seriesflow.llm.ordered_sets import JaccardConfig
from seriesflow.llm.secret_scan import SECRET_FORMATS, find_secrets
from seriesflow.llm.sharding import assign_shards
from seriesflow.llm.token_files import TokenFiles
from seriesflow.llm.toxicity import ToxicityModel
from seriesflow.llm.url_filter import classify_urls, build_site_rules
from seriesflow.workspace import new_shared_path

# Site rules of the crawl policy, as (verdict, host, path).
SITES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Hostname patterns to block when no site rule applies.
BLOCKED_PATTERNS = ("||ads^", "||adult^", "||casino^", "||porn^", "||spam^")
N_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
INFILLING = InfillingConfig(unit="line", percent=100, spm_percent=50, seed=7)
JACCARD_CONFIG = JaccardConfig(n_words=4, threshold=0.85)
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP_SYMBOLS = "[#$%&*|]"


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus one separator."""
    return F.octet_length(null_to_empty("text")).cast("bigint") + 1


def mixing_key(n_words: Column) -> Column:
    """Return the sampling key that orders documents within a source, weighted by prose quality."""
    return sampling_key(F.struct("doc_id", "text"), prose_quality("text", n_words))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.col("matches.item_id").cast("array<string>")
    item_ids = F.sort_array(F.array_distinct(F.filter(item_ids, F.isnotnull)))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = _fold_id(5).eqNullSafe(0)
    scored_df = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_flagged",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 80% word-bigram similarity."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and the matching rule for each page."""
    single_row_df = spark.range(1, numPartitions=1)
    sites = F.inline(F.array(*(F.struct(*map(F.lit, site)) for site in SITES)))
    site_rules = build_site_rules(
        single_row_df.select(sites).toDF("verdict", "host", "path")
    )
    blocklist_rules = single_row_df.select(
        F.explode(F.lit(list(BLOCKED_PATTERNS))).alias("pattern"),
        F.lit("block").alias("verdict"),
        F.lit(0).alias("priority"),
    )
    rules = site_rules.unionByName(blocklist_rules, allowMissingColumns=True)
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, colocating identical texts."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    sharded_df = assign_shards(
        store(sizes_df, "documents"),
        N_SHARDS,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's location in them.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    token_files = TokenFiles.write(
        docs, new_shared_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return token_files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5 times the corpus, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "size", count_words("text")
    )
    keyed_df = docs.select(
        "doc_id", "source", "size", mixing_key(F.col("size")).alias("key")
    )
    keyed_df = store(keyed_df, "documents")
    weights = assign_cyclic_weights(keyed_df, SOURCE_WEIGHTS)
    plan_df = plan_mix(
        keyed_df, weights, F.col("size"), F.col("key"), MIX_SHARE, MAX_EPOCHS
    )
    sampled_words = F.col("copies") * F.col("size")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def _format_span_list(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for known secret formats."""
    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(_format_span_list(filter_by_kind(*known_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_span_list(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(7).eqNullSafe(2)
    model = ClassModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and report each split, with a round-trip digest."""
    infilled_df = fill_in_middle(read_table(spark, data_dir, "documents"), INFILLING)
    return infilled_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(
            restore_original_text(F.col("output"), F.col("form"), INFILLING), 256
        ).alias("restored_sha256"),
    )


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 85% exact Jaccard similarity of word 4-grams."""
    jaccard_join = JaccardJoin.prepare(
        read_table(spark, data_dir, "documents"), JACCARD_CONFIG
    )
    return jaccard_join.components().select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what five cleaning filters remove per language, across all 120 filter orderings.

    A removes short texts, B repetitive ones, C those with many capitals, D those with markup
    symbols, and E exact duplicates. A document counts as good or toxic if any label marks it so.
    """
    text = null_to_empty("text")
    n_words = F.size("words").cast("bigint")
    n_distinct = F.size(F.array_distinct("words")).cast("bigint")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    reject_conditions = {
        "A": n_words < MIN_WORDS,
        "B": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * n_capitals > MAX_CAPITALS_PERCENT * F.length(text).cast("bigint"),
        "D": text.rlike(MARKUP_SYMBOLS),
    }
    docs = read_table(spark, data_dir, "documents")
    flagged_df = docs.withColumn(
        "words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "lang",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *(condition.alias(name) for name, condition in reject_conditions.items()),
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    flagged_df = with_duplicate_flag(store(flagged_df, "verdicts"), "digest", "E").join(
        labels, "doc_id", "left"
    )
    losses = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    audit_df = audit_filters(
        flagged_df,
        {name: F.col(name) for name in "ABCDE"},
        null_to_empty("lang"),
        losses,
    )
    metric_columns = "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    return audit_df.select("part", "filter_order", "step", *metric_columns)
