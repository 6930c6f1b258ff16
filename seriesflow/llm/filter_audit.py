"""Measure what each of several filters removes under every possible filter order.

The filters are evaluated once. Spark counts the rows in each group (`part`) by the set of filters
they fail, which gives a tensor with one axis of length two per filter. Each metric for each step of
each order is then a contraction of that tensor with one vector per axis: passed, failed or either.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.frames import unique_column_name, join_salted, store

# Seven filters have 5,040 orders, and the output grows factorially with the number of filters.
MAX_FILTERS = 7
ROWS_PER_BATCH = 200_000
STEP_COLUMNS = {
    "part": "string",
    "filter_order": "string",
    "step": "int",
    "filter": "string",
}
METRICS = ("kept", "removed", "redundant", "unique_fails", "shapley")

_PASSED, _FAILED, _EITHER = np.array([[1, 0], [0, 1], [1, 1]])


def _contract_filter_axes(counts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract the trailing axes of `counts`, one per filter, with `selectors[step, filter]`."""
    axes = range(selectors.shape[1])
    step_axis = len(axes)
    operands = [
        operand for axis in axes for operand in (selectors[:, axis], [step_axis, axis])
    ]
    return np.einsum(
        counts, [..., *axes], *operands, [..., step_axis], optimize="greedy"
    )


def compute_step_metrics(counts: np.ndarray, orders: np.ndarray) -> list[np.ndarray]:
    """Return the `METRICS`, then each extra measure's losses, per part and step of all `orders`.

    `counts` has a part axis, a measure axis and one axis per filter, where index 1 means failed.
    Measure 0 counts all rows.
    """
    n_orders, n_filters = orders.shape
    filter_steps = np.repeat(orders.argsort(axis=1), n_filters, axis=0)[..., None]
    current_step = np.tile(np.arange(n_filters), n_orders)[:, None, None]

    def build_selectors(
        earlier: np.ndarray, current: np.ndarray, later: np.ndarray
    ) -> np.ndarray:
        return np.where(
            filter_steps < current_step,
            earlier,
            np.where(filter_steps == current_step, current, later),
        )

    row_counts = counts[:, 0]
    removed, *losses = _contract_filter_axes(
        counts, build_selectors(_PASSED, _FAILED, _EITHER)
    ).swapaxes(0, 1)
    is_current_filter = (filter_steps == current_step)[..., 0].astype(np.int64)
    return [
        _contract_filter_axes(row_counts, build_selectors(_PASSED, _PASSED, _EITHER)),
        removed,
        _contract_filter_axes(row_counts, build_selectors(_EITHER, _FAILED, _EITHER))
        - removed,
        _contract_filter_axes(row_counts, build_selectors(_PASSED, _FAILED, _PASSED)),
        removed @ is_current_filter @ is_current_filter.T,
        *losses,
    ]


def _aggregate_failure_combinations(
    rows: DataFrame,
    failures: Sequence[Column],
    part: Column,
    measures: Sequence[Column],
) -> DataFrame:
    """Return one row per part, with measure totals per observed combination of failed filters."""
    bits = (
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(failures[::-1])
    )
    counts = F.array(*(F.coalesce(F.sum(measure), F.lit(0)) for measure in measures))
    return (
        rows.groupBy(part.cast("string").alias("part"), sum(bits).alias("cell"))
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("cell", "counts")).alias("cells"))
    )


def _build_count_tensors(
    cells: pa.ListArray, n_measures: int, n_filters: int
) -> np.ndarray:
    flat_cells = cells.flatten()
    part_idx = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    values = flat_cells.field("counts").flatten().to_numpy().reshape(-1, n_measures)
    counts = np.zeros((len(cells), n_measures, 2**n_filters), np.int64)
    counts[part_idx, :, flat_cells.field("cell").to_numpy()] = values
    return counts.reshape(len(cells), n_measures, *[2] * n_filters)


def audit_filters(
    rows: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and one-based `step`, with the step's `filter`.

    `failures` maps each filter name to the condition that removes a row; null counts as passing.
    An order is labelled by joining those names with `separator`. The metrics are row counts within
    the part, including zeros:

    * `kept` and `removed`: rows remaining after the step, and rows removed by it;
    * `redundant`: rows that fail this filter but were removed earlier;
    * `unique_fails`: rows that fail only this filter;
    * `shapley`: rows removed by this filter, summed over all orders;
    * one column per entry in `losses`: rows removed by the step that meet that condition.

    An integer `weight`, such as a token count, weights each row; a null weight counts as zero.
    Duplicate rows are all counted, a null `part` forms its own group, and empty input gives empty
    output. Each task pre-aggregates a part to a few counts, regardless of its size.
    """
    filter_names, losses = list(failures), dict(losses or {})
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    if conflicts := sorted(
        {*STEP_COLUMNS, *METRICS} & {name.lower() for name in losses}
    ):
        raise ValueError(f"These names of losses are taken: {', '.join(conflicts)}")
    columns = {**STEP_COLUMNS, **dict.fromkeys([*METRICS, *losses], "bigint")}
    n_measures = 1 + len(losses)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = np.array(list(permutations(range(len(filter_names)))))
        order_labels = pa.array(map(separator.join, permutations(filter_names)))
        parts_per_batch = ROWS_PER_BATCH // orders.size
        for batch in batches:
            for start in range(0, len(batch), parts_per_batch):
                parts = batch[start : start + parts_per_batch]
                metrics = compute_step_metrics(
                    _build_count_tensors(parts["cells"], n_measures, len(filter_names)),
                    orders,
                )
                part_idx, order_idx, step_idx = np.indices(
                    (len(parts), *orders.shape)
                ).reshape(3, -1)
                labels = [
                    parts["part"].take(part_idx),
                    order_labels.take(order_idx),
                    step_idx.astype(np.int32) + 1,
                    pa.array(filter_names).take(orders[order_idx, step_idx]),
                ]
                yield pa.record_batch(
                    [*labels, *map(np.ravel, metrics)], names=list(columns)
                )

    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
    row_weight = (F.lit(1) if weight is None else weight).cast("bigint")
    measures = [
        row_weight,
        *(F.when(condition, row_weight) for condition in losses.values()),
    ]
    return _aggregate_failure_combinations(
        rows, list(failures.values()), part, measures
    ).mapInArrow(audit_batches, schema)


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the cheapest `filter_order`, its `cost` and the `worst_cost` per `part` of an audit.

    `costs` maps each filter to its cost per input row; unlisted filters cost nothing. All orders
    keep the same rows, but when filters overlap, ranking them individually cannot determine the
    cheapest order. Ties go to the order whose name sorts first.
    """
    row_costs = (F.when(F.col("filter") == name, cost) for name, cost in costs.items())
    step_cost = F.coalesce(*row_costs, F.lit(0)) * (F.col("kept") + F.col("removed"))
    return (
        audit.groupBy("part", "filter_order")
        .agg(F.sum(step_cost).alias("cost"))
        .groupBy("part")
        .agg(
            F.min(F.struct("cost", "filter_order")).alias("best"),
            F.max("cost").alias("worst"),
        )
        .select(
            "part", "best.filter_order", "best.cost", F.col("worst").alias("worst_cost")
        )
    )


def with_duplicate_flag(
    rows: DataFrame, digest_col: str, flag_col: str = "is_copy"
) -> DataFrame:
    """Add `flag_col`, which is true if a row with a smaller `doc_id` has the same `digest_col`.

    Rows that share the smallest `doc_id` are not flagged, nor are rows with a null id or digest.
    `rows` is scanned three times, so it should be materialized and narrow. The join is salted to
    avoid skew from large duplicate groups.
    """
    min_id_col = unique_column_name(rows)
    groups = rows.groupBy(digest_col).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("doc_id")
    )
    duplicate_groups = store(
        groups.filter(F.col(min_id_col) < F.col("doc_id")).drop("doc_id"),
        "copied-texts",
    )
    joined = join_salted(rows, duplicate_groups, digest_col, F.col("doc_id"))
    return joined.withColumn(
        flag_col, (F.col(min_id_col) < F.col("doc_id")).eqNullSafe(True)
    ).drop(min_id_col)
