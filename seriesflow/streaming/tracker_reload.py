"""Reload an outbreak's country histories whenever a higher-ranked tracker response arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.expressions import first_matching_label, all_not_null
from seriesflow.operators.selection import keep_last
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.countries.tracker import (
    METRICS,
    MIRROR_ORDER,
    POLL_KEYS,
    build_country_series,
    is_successful_response,
    parse_response_bodies,
    response_preference_order,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import create_checkpointed_writer
from seriesflow.workspace import cached, materialize

RESPONSE_COLUMNS = [*POLL_KEYS, *MIRROR_ORDER]
COLUMNS = ["feed_id", "countrycode", "date", *METRICS, "response_id"]


def _parse_and_validate_responses(responses: DataFrame) -> DataFrame:
    rejection_rules = {
        "malformed document": F.isnull("document"),
        "missing metric": ~all_not_null(
            *(f"document.{metric}.locations" for metric in METRICS)
        ),
    }
    successful_responses = responses.filter(is_successful_response()).select(
        *RESPONSE_COLUMNS, "body"
    )
    return parse_response_bodies(successful_responses).withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def read_current_histories(warehouse: Warehouse) -> DataFrame:
    """Read the histories from each feed's highest-ranked valid response so far."""
    served_df = warehouse.table("served_responses").read()
    histories_df = warehouse.table("country_histories").read()
    return histories_df.join(served_df, "response_id", "semi").select(
        histories_df.columns
    )


def country_histories_writer(
    responses: DataFrame, warehouse: Warehouse, countries: DataFrame
) -> DataStreamWriter:
    """Maintain the tables behind `read_current_histories`.

    Each batch appends the rows of its higher-ranked responses, then atomically points their feeds
    at them in the small `served_responses` table. Superseded rows are compacted once there are as
    many superseded responses as feeds, so the amortized reload cost is independent of table size.
    """
    histories_table = warehouse.table("country_histories")
    served_table = warehouse.table("served_responses")
    quarantine = warehouse.quarantine("country_histories")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = served_table.manifest()
        if manifest.progress.get("batch_id") == batch_id:
            return
        with cached(_parse_and_validate_responses(batch_df)) as documents:
            quarantine.append(
                documents.filter(all_not_null("reason")).drop("document"), batch_id
            )
            candidates_df = documents.filter(F.isnull("reason")).select(
                RESPONSE_COLUMNS
            )
            previous_df = (
                served_table.read(manifest)
                if manifest.version
                else candidates_df.limit(0)
            )
            best_df = materialize(
                keep_last(
                    previous_df.union(candidates_df),
                    ["feed_id"],
                    response_preference_order(),
                ),
                "best",
            )
            changed_df = best_df.join(previous_df, "response_id", "anti")
            documents_to_load = documents.join(changed_df, "response_id", "semi")
            histories_df = build_country_series(
                documents_to_load, countries, "response_id"
            )
            histories_table.append(histories_df.select(COLUMNS), batch_id)

        n_feeds = best_df.count()
        n_stored = manifest.progress.get("n_stored", 0) + changed_df.count()
        needs_compaction = n_stored >= 2 * n_feeds
        progress = {
            "batch_id": batch_id,
            "n_stored": n_feeds if needs_compaction else n_stored,
        }
        served_table.replace(best_df, progress)
        if needs_compaction:
            histories_table.replace(
                read_current_histories(warehouse), {"batch_id": batch_id}
            )

    return create_checkpointed_writer(
        responses, warehouse, "country_histories"
    ).foreachBatch(write_batch)


def stream_tracker_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace each outbreak's stored histories on every valid poll, and keep them otherwise."""
    feeds = Feeds(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    countries = get_configured_countries(feeds.read("countries"))
    job = partial(country_histories_writer, countries=countries)
    responses = feeds.read("tracker_responses")
    replay_rows(responses, F.col("response_id"), job, "country_histories", warehouse)
    return read_current_histories(warehouse)
