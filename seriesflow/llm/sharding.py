"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Groups are atomic and ordered by the hash of their key. The minimum feasible capacity is found by
binary search with a greedy feasibility check, in a single SQL expression.

Instead of processing every group, that expression operates on runs of adjacent groups and may split
a run at any point, which gives a lower bound on the capacity. Runs that were split are subdivided
and the search repeats. Once every shard boundary falls between groups, the lower bound is feasible
and therefore optimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from seriesflow.functions.expressions import let
from seriesflow.llm.frames import integer_divide, unique_column_name, join_lookup, store

KEY_BITS = 63
# Each run subdivides into 2**8 shorter runs, and each leaf run into about 2**10 groups.
FAN_OUT_BITS = 8
LEAF_BITS = 10
# Slots are numbered in at most 2**16 buckets, each with roughly 2**5 rows or more.
MAX_BUCKET_BITS = 16
MIN_BUCKET_ROW_BITS = 5


def group_key(group: Column) -> Column:
    """Return a group's hashed sort key. A collision only keeps the colliding groups together."""
    return F.shiftrightunsigned(F.xxhash64(group), 1)


def _packed_start_offset(offset: Column, run: Column, capacity: Column) -> Column:
    """Return the start offset of `run` in a greedy packing where shard n starts at n * capacity."""
    remaining = capacity - offset % capacity
    return F.when(
        run["is_group"] & (run["size"] > remaining), offset + remaining
    ).otherwise(offset)


def _find_min_capacity(
    runs: Column, total_size: Column, max_group_size: Column, n_shards: int
) -> Column:
    def is_feasible(capacity: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        end_offset = F.aggregate(
            runs,
            zero,
            lambda acc, run: _packed_start_offset(acc, run, capacity) + run["size"],
        )
        return end_offset <= capacity * n_shards

    def bisect_step(bounds: Column, _: Column) -> Column:
        low, high = bounds[0], bounds[1]
        return let(
            integer_divide(low + high, 2),
            lambda mid: F.when(is_feasible(mid), F.array(low, mid)).otherwise(
                F.array(mid + 1, high)
            ),
        )

    avg_size = integer_divide(total_size + n_shards - 1, n_shards)
    steps = F.sequence(F.lit(0), F.length(F.bin(max_group_size)))
    return F.aggregate(
        steps,
        F.array(F.greatest(avg_size, max_group_size), avg_size + max_group_size),
        bisect_step,
    )[1]


def _find_boundary_runs(groups: DataFrame, run_key: Column, n_shards: int) -> list[Row]:
    """Return the runs where the optimal packing starts a new shard (at most `n_shards` - 1)."""
    runs = groups.groupBy(run_key.alias("key")).agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        (F.count("*") == 1).alias("is_group"),
    )
    run_summary = runs.agg(
        F.sort_array(F.collect_list(F.struct("key", "size", "is_group"))).alias("runs"),
        F.sum("size").alias("total"),
        F.max("largest").alias("largest"),
    )

    def find_boundaries(capacity: Column) -> Column:
        def pack_run(state: Column, run: Column) -> Column:
            start = _packed_start_offset(state["filled"], run, capacity)
            is_split = start % capacity + run["size"] > capacity
            boundary = F.struct(run["key"].alias("key"), is_split.alias("is_split"))
            starts_shard = is_split | (start > 0) & (start % capacity == 0)
            boundaries = F.when(
                starts_shard, F.array_append(state["cuts"], boundary)
            ).otherwise(state["cuts"])
            return F.struct(
                (start + run["size"]).alias("filled"), boundaries.alias("cuts")
            )

        empty_boundaries = F.array().cast(
            "array<struct<key: bigint, is_split: boolean>>"
        )
        initial_state = F.struct(
            F.lit(0).cast("bigint").alias("filled"), empty_boundaries.alias("cuts")
        )
        return F.aggregate("runs", initial_state, pack_run)["cuts"]

    capacity = _find_min_capacity(
        F.col("runs"), F.col("total"), F.col("largest"), n_shards
    )
    return run_summary.select(F.inline(let(capacity, find_boundaries))).collect()


def minimax_cuts(
    groups: DataFrame, n_shards: int, leaf_bits: int = LEAF_BITS
) -> list[int]:
    """Return the start keys of shards 1, 2, ... for materialized `groups` with `key` and `size`."""
    depth = max(groups.count().bit_length() - leaf_bits, 0)
    levels = [*range(FAN_OUT_BITS, depth, FAN_OUT_BITS), depth]
    split_prefixes: dict[int, list[int]] = {KEY_BITS - bits: [] for bits in levels}
    while True:
        run_key = F.col("key")
        for shift, prefixes in reversed(split_prefixes.items()):
            prefix = F.shiftright("key", shift)
            run_key = F.when(prefix.isin(prefixes), run_key).otherwise(
                F.shiftleft(prefix, shift)
            )
        boundary_runs = _find_boundary_runs(groups, run_key, n_shards)
        if not any(run.is_split for run in boundary_runs):
            return [run.key for run in boundary_runs]
        coarsest_shifts = {
            run.key: next(
                shift
                for shift in split_prefixes
                if run.key >> shift not in split_prefixes[shift]
            )
            for run in boundary_runs
            if run.is_split
        }
        for key, shift in coarsest_shifts.items():
            split_prefixes[shift].append(key >> shift)


def _shard_for_key(key: Column, boundaries: list[int]) -> Column:
    """Return the shard index of `key` by binary search: the number of `boundaries` <= `key`."""
    steps = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length() + 1))]
    )
    boundary_keys = F.lit(boundaries).cast("array<bigint>")

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                F.get(boundary_keys, n + step - 1) <= target, n + step
            ).otherwise(n),
        )

    return let(key, binary_search)


def _fill_empty_shards(
    groups: DataFrame, boundaries: list[int], n_shards: int
) -> list[int]:
    """Add boundaries until no shard is empty or no shard has more than one group.

    Greedy packing may leave shards unused, especially when one group is very large. Each unused
    shard is used to split the shard with the most divisible data. Keys are hashes, so equal-width
    key ranges hold roughly equal amounts of data.
    """
    while len(boundaries) + 1 < n_shards:
        shard_stats = groups.groupBy(_shard_for_key(F.col("key"), boundaries)).agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.count("*").alias("n_groups"),
            (F.sum("size") - F.max("size")).alias("divisible"),
        )
        n_parts = dict.fromkeys(sorted(shard_stats.collect()), 1)
        for _ in range(n_shards - len(n_parts)):
            if splittable := [
                shard for shard, n in n_parts.items() if n < shard.n_groups
            ]:
                n_parts[
                    max(splittable, key=lambda shard: shard.divisible / n_parts[shard])
                ] += 1
        if sum(n_parts.values()) == len(n_parts):
            break
        range_starts = [
            shard.first + (shard.last - shard.first + 1) * part // n
            for shard, n in n_parts.items()
            for part in range(n)
        ]
        nonempty_shards = groups.groupBy(
            _shard_for_key(F.col("key"), range_starts)
        ).agg(F.min("key").alias("first"))
        boundaries = sorted(shard.first for shard in nonempty_shards.collect())[1:]
    return boundaries


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, row_id: Column
) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, consecutive `slot` within that shard.

    Rows with the same `group`, including null, get the same shard and adjacent slots. A shard is
    empty only if there are too few groups. A `size` that is null or below 1 is treated as 1.
    Duplicate rows each get their own slot, and a very large row may occupy an entire shard.

    Slots are numbered per bucket. Groups with many rows are salted across buckets by `row_id`.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key, salt = group_key(group), F.xxhash64(row_id)
    size = F.greatest(size.cast("bigint"), F.lit(1))
    row_sizes = store(
        df.select(key.alias("key"), salt.alias("salt"), size.alias("size")), "sizes"
    )
    groups = row_sizes.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    groups = store(groups, "groups")
    boundaries = _fill_empty_shards(groups, minimax_cuts(groups, n_shards), n_shards)

    # Both broadcast tables have at most a few rows per bucket, regardless of the size of `df`.
    n_rows = row_sizes.count()
    bucket_bits = min(
        max(n_rows.bit_length() - MIN_BUCKET_ROW_BITS, 0), MAX_BUCKET_BITS
    )
    n_salt_buckets = F.ceil(F.col("n_rows") / ((n_rows >> bucket_bits) + 1)).alias(
        "n_pieces"
    )
    skewed_groups = F.broadcast(
        groups.select("key", n_salt_buckets).filter("n_pieces > 1")
    )

    def with_bucket(
        input_df: DataFrame, output_col: str, key: Column, salt: Column
    ) -> DataFrame:
        def build_bucket(lookup: Column) -> dict[str, Column]:
            # A salted group gets its own buckets, sorted after the other groups in its key range.
            fields = {
                "shard": _shard_for_key(key, boundaries),
                "range": F.shiftright(key, KEY_BITS - bucket_bits),
                "large": F.coalesce(lookup["key"], F.lit(-1)),
                "piece": F.pmod(salt, F.coalesce(lookup["n_pieces"], F.lit(1))),
            }
            return {
                output_col: F.struct(
                    *(value.alias(name) for name, value in fields.items())
                )
            }

        return join_lookup(
            input_df, skewed_groups, lambda lookup: lookup["key"] == key, build_bucket
        )

    bucket_counts = (
        with_bucket(row_sizes, "bucket", F.col("key"), F.col("salt"))
        .groupBy("bucket")
        .count()
    )
    shard_window = Window.partitionBy("bucket.shard").orderBy("bucket")
    offsets = bucket_counts.withColumn(
        "offset", F.sum("count").over(shard_window) - F.col("count")
    )

    bucket_col = unique_column_name(df, "_bucket")
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(key, row_id)) - 1
    )
    return join_lookup(
        with_bucket(df, bucket_col, key, salt),
        F.broadcast(store(offsets, "slot-offsets")),
        lambda lookup: lookup["bucket"] == F.col(bucket_col),
        lambda lookup: {
            "shard": F.col(bucket_col)["shard"],
            "slot": lookup["offset"] + index_in_bucket,
        },
    ).drop(bucket_col)
