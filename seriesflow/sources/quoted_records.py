"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Whether a line break ends a record depends on all preceding quotes. However, a line can only start
in one of two states, inside or outside a quoted field, so it can be evaluated for both. The result
is a state transition that preserves the state, toggles it, or resets it to a fixed value.
Transitions compose associatively: the state follows from the parity of the toggles since the last
reset. Each split is therefore reduced to one transition, a prefix scan over the file's splits gives
their start states, and each split then finds its record boundaries independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import quoted
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.selection import keep_last
from seriesflow.operators.series import Series
from seriesflow.sources.delimited import has_unclosed_quote
from seriesflow.sources.lines import (
    FILE,
    LINE,
    LINE_NO,
    SPLIT_LINE_SERIES,
    LINE_POSITION_COLUMNS,
    SPLIT,
    SPLIT_SERIES,
    read_lines,
    strip_carriage_return,
)
from seriesflow.workspace import materialize

# Whether a text segment ends inside quotes, for each start state: outside and inside quotes.
_TRANSITION_COLUMNS = ["_from_outside", "_from_inside"]
# The resolved state: whether the segment actually starts or ends inside quotes.
_STARTS, _ENDS = "_starts_inside", "_ends_inside"


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines.

    A per-line check is enough: the first such record begins with a line that has an unclosed quote.
    """
    return (
        not spark.read.text(path).filter(has_unclosed_quote(F.col("value"))).isEmpty()
    )


def _accumulate_transitions(stretches: DataFrame, series: Series) -> DataFrame:
    """Replace each segment's transition with the cumulative transition of its series (inclusive)."""
    from_outside, from_inside = map(F.col, _TRANSITION_COLUMNS)
    is_toggle = from_outside & ~from_inside
    n_toggles = F.col("_n_flips")
    reset_offset = F.when(
        from_outside == from_inside, from_outside.cast("int") - n_toggles
    )

    def ends_inside_quotes(start_state: int) -> Column:
        return (
            F.coalesce(series.last_known(reset_offset), F.lit(start_state)) + n_toggles
        ) % 2 == 1

    return (
        stretches.withColumn("_n_flips", F.count_if(is_toggle).over(series.so_far))
        .withColumns(
            {
                name: ends_inside_quotes(state)
                for state, name in enumerate(_TRANSITION_COLUMNS)
            }
        )
        .drop("_n_flips")
    )


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute the cumulative transition within each split at every line that contains a quote.

    Other lines cannot change the state and are omitted.
    """
    line_variants = F.col(LINE), F.concat(F.lit('"'), LINE)
    transition_cols = (
        has_unclosed_quote(line).alias(name)
        for line, name in zip(line_variants, _TRANSITION_COLUMNS)
    )
    transitions_df = lines_df.filter(F.col(LINE).contains('"')).select(
        *LINE_POSITION_COLUMNS, *transition_cols
    )
    return materialize(
        _accumulate_transitions(transitions_df, SPLIT_LINE_SERIES), "quote-effects"
    )


def _compute_split_states(lines_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Return each split's `_first` and `_last` line numbers and its start state, `_STARTS`."""
    splits_df = (
        lines_df.groupBy(FILE, SPLIT)
        .agg(F.min(LINE_NO).alias("_first"), F.max(LINE_NO).alias("_last"))
        .join(
            keep_last(transitions_df, [FILE, SPLIT], [LINE_NO]), [FILE, SPLIT], "left"
        )
        .fillna(dict(zip(_TRANSITION_COLUMNS, [False, True])))
        .transform(_accumulate_transitions, SPLIT_SERIES)
        .select(
            FILE, SPLIT, "_first", "_last", F.col(_TRANSITION_COLUMNS[0]).alias(_ENDS)
        )
        .withColumn(_STARTS, SPLIT_SERIES.previous(_ENDS).eqNullSafe(True))
    )
    splits_df = materialize(splits_df, "quote-states")
    if unclosed := keep_last(splits_df, [FILE], [SPLIT]).filter(_ENDS).first():
        raise ValueError(f"A quote never closes in {unclosed[FILE]}.")
    return splits_df.drop(_ENDS)


def _find_partial_lines(lines_df: DataFrame) -> DataFrame:
    """Return the positions of record fragments: lines that start or end inside quotes."""
    transitions_df = _compute_quote_transitions(lines_df)
    splits_df = _compute_split_states(lines_df, transitions_df)
    end_state = F.when(F.col(_STARTS), F.col(_TRANSITION_COLUMNS[1])).otherwise(
        F.col(_TRANSITION_COLUMNS[0])
    )
    line_states_df = transitions_df.join(splits_df, [FILE, SPLIT]).select(
        *LINE_POSITION_COLUMNS, "_last", end_state.alias(_ENDS)
    )
    start_states_df = splits_df.select(
        FILE, SPLIT, F.col("_first") - 1, "_last", _STARTS
    )
    # A state lasts until the next line with a quote, or the end of the split.
    quoted_breaks_df = (
        line_states_df.union(start_states_df)
        .withColumn("_until", F.coalesce(SPLIT_LINE_SERIES.following(LINE_NO), "_last"))
        .filter(F.col(_ENDS) & (F.col(LINE_NO) < F.col("_until")))
        .select(
            FILE, F.explode(F.sequence(LINE_NO, F.col("_until") - 1)).alias("_before")
        )
    )
    adjacent_lines = F.posexplode(F.array("_before", F.col("_before") + 1)).alias(
        "_side", LINE_NO
    )
    state_flags = (
        F.bool_or(F.col("_side") == n).alias(name)
        for n, name in enumerate([_ENDS, _STARTS])
    )
    partial_df = (
        quoted_breaks_df.select(FILE, adjacent_lines)
        .groupBy(LINE_NO, FILE)
        .agg(*state_flags)
    )
    return materialize(partial_df, "partial-lines")


def _concat_record_fragments(fragments_df: DataFrame, series: Series) -> DataFrame:
    """Concatenate each record's fragments within a series, keeping the first fragment's position."""
    passthrough = [
        quoted(name)
        for name in fragments_df.drop(
            *LINE_POSITION_COLUMNS, LINE, _STARTS, _ENDS
        ).columns
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct(LINE_NO, LINE)))[LINE]
    record_start = series.last_known(F.when(~F.col(_STARTS), F.col(LINE_NO)))
    return (
        fragments_df.withColumn("_first", record_start)
        .groupBy(*series.keys, "_first", *passthrough)
        .agg(
            *(
                F.min(name).alias(name)
                for name in LINE_POSITION_COLUMNS
                if name not in series.keys
            ),
            F.array_join(sorted_lines, "\n").alias(LINE),
            *(F.bool_and(name).alias(name) for name in (_STARTS, _ENDS)),
        )
        .drop("_first")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 CSV record as a `LINE` string, with its first line's `LINE_POSITION_COLUMNS`.

    A field is quoted only if it starts with a quote; an unclosed quote is an error. The prefix scan
    runs on the positions of lines with quotes, and the text is shuffled only if there are too many
    multiline records to broadcast their positions. At most two fragments per split go to the final
    merge, which runs in one task per file.
    """
    lines_df = read_lines(spark, path).withColumn(
        LINE, F.make_valid_utf8(F.col(LINE).cast("string"))
    )
    partial_df = _find_partial_lines(lines_df)
    join_keys = [LINE_NO, FILE]
    is_fragment = F.col(_STARTS) | F.col(_ENDS)
    within_split_df = materialize(
        _concat_record_fragments(
            lines_df.join(partial_df, join_keys), SPLIT_LINE_SERIES
        ),
        "record-pieces",
    )
    cross_split_df = _concat_record_fragments(
        within_split_df.filter(is_fragment), Series([FILE], [LINE_NO])
    )
    records_df = union_tables(
        lines_df.join(partial_df, join_keys, "anti"),
        within_split_df.filter(~is_fragment),
        cross_split_df,
    )
    return records_df.drop(_STARTS, _ENDS).withColumn(
        LINE, strip_carriage_return(F.col(LINE))
    )
