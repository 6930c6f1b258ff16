"""Tracker poll history: mirror failover and data changes between consecutive polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import first_matching_label
from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.series import Series
from seriesflow.plans.countries.tracker import (
    MIRROR_ORDER,
    POLL_KEYS,
    get_first_successful_responses,
    is_successful_response,
    national_locations,
    pivot_histories,
    parse_response_bodies,
    unfold_pairs,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.workspace import materialize

POLL_SERIES = Series(["feed_id"], ["polled_at"])
COMPARISON_SIDES = ["old_total", "new_total"]


def mirror_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful mirror for each poll, and the data staleness if all failed.

    `failed_tries` counts the failures before the selected response. While all mirrors fail, the
    feed's last successful response is still served, and `stale_seconds` is its age.
    """
    responses_df = Feeds(spark, data_dir).read("tracker_responses")
    rank = F.struct(*MIRROR_ORDER)
    candidate = F.when(
        is_successful_response(),
        F.struct(rank.alias("rank"), "mirror_host", "polled_at"),
    )
    polls_df = materialize(
        responses_df.groupBy(POLL_KEYS).agg(F.min(candidate).alias("choice")), "polls"
    )
    failures_df = (
        responses_df.filter(~is_successful_response())
        .join(polls_df, POLL_KEYS)
        .filter(F.isnull("choice") | (rank < F.col("choice.rank")))
        .groupBy(POLL_KEYS)
        .agg(F.count("*").alias("failed_tries"))
    )
    forward_filled = ChunkedSeries.split(polls_df, POLL_SERIES).apply(
        lambda df, series: df.withColumn("served", series.last_known("choice")),
        sparse=["choice"],
    )
    return forward_filled.rows.join(failures_df, POLL_KEYS, "left").select(
        *POLL_KEYS,
        "choice.rank.response_id",
        "choice.mirror_host",
        F.coalesce("failed_tries", F.lit(0)).alias("failed_tries"),
        F.col("served.rank.response_id").alias("served_response_id"),
        (F.col("polled_at") - F.col("served.polled_at"))
        .cast("bigint")
        .alias("stale_seconds"),
    )


def _build_poll_comparisons(polls_df: DataFrame) -> DataFrame:
    """Assign each response its roles: `new_total` for its own poll and `old_total` for the next."""

    def assign_roles(df: DataFrame, series: Series) -> DataFrame:
        current_poll = F.when(
            F.isnotnull(series.previous("polled_at")), F.col("polled_at")
        )
        poll_times = F.array(series.following("polled_at"), current_poll)
        return df.withColumn(
            "roles", F.map_from_arrays(F.lit(COMPARISON_SIDES), poll_times)
        )

    roles_df = (
        ChunkedSeries.split(polls_df, POLL_SERIES).apply(assign_roles, after=1).rows
    )
    return roles_df.select("response_id", "roles")


def _drop_unchanged_entries(pairs: DataFrame) -> DataFrame:
    """Drop entries that match in both histories (nearly all) to avoid parsing their dates."""

    def diff_entry(_: Column, old: Column, new: Column) -> Column:
        return F.when(~old.eqNullSafe(new), F.array(old, new))

    def extract_side(index: int) -> Column:
        return F.transform_values("differences", lambda _, totals: totals[index])

    diff_map = F.map_zip_with(
        *(F.coalesce(name, F.create_map()) for name in COMPARISON_SIDES), diff_entry
    )
    return (
        pairs.withColumn(
            "differences", F.map_filter(diff_map, lambda _, pair: pair.isNotNull())
        )
        .withColumns(
            {name: extract_side(index) for index, name in enumerate(COMPARISON_SIDES)}
        )
        .drop("differences")
    )


def tracker_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national totals that were added, removed or revised in each tracker poll.

    Each poll is compared with the feed's previous poll that returned a well-formed document. Null
    counts are treated as missing.
    """
    responses_df = get_first_successful_responses(
        Feeds(spark, data_dir).read("tracker_responses")
    )
    parsed_df = parse_response_bodies(
        responses_df.select(*POLL_KEYS, "response_id", "body")
    )
    documents = materialize(parsed_df.filter(F.isnotnull("document")), "documents")
    comparisons_df = (
        documents.drop("polled_at")
        .join(_build_poll_comparisons(documents.drop("document")), "response_id")
        .transform(national_locations, "feed_id", "roles")
        .select("*", F.explode("roles").alias("role", "polled_at"))
        .filter(F.isnotnull("polled_at"))
    )
    keys = [*POLL_KEYS, "metric", "country_code"]
    old, new = F.col("old_total"), F.col("new_total")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="revised"
    )
    return (
        pivot_histories(comparisons_df, keys, "role", COMPARISON_SIDES)
        .transform(_drop_unchanged_entries)
        .transform(unfold_pairs, COMPARISON_SIDES)
        .filter(~old.eqNullSafe(new))
        .select(*keys, "date", change_type.alias("change"), old, new)
    )
