"""Type inference for string columns that have no declared type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import first_matching_label, quoted
from seriesflow.functions.numbers import parse_integer, parse_scientific
from seriesflow.functions.text import matches

# Tokens that publishers use for missing values.
MISSING_TOKENS = ["", "n/a", "N/A", "#N/A", "NA", "NaN", "nan", "NULL", "null"]
# Parsers by numeric type, narrowest first.
NUMBER_PARSERS = {"bigint": parse_integer, "double": parse_scientific}


def null_if_missing(text: Column, value: Column | None = None) -> Column:
    """Return null if `text` is in `MISSING_TOKENS`, otherwise `value` (which defaults to `text`)."""
    # Avoid `isin`: it generates code per token, and the JVM does not compile oversized methods.
    return F.when(
        ~F.array_contains(F.lit(MISSING_TOKENS), text), text if value is None else value
    )


def column_names(headers: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return a case-insensitively unique column name for each header, as Spark requires."""
    names = []
    seen = {"", *(name.lower() for name in reserved)}
    for name in headers:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def infer_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep_digits: bool = False
) -> DataFrame:
    """Cast each given string column to bigint, or else double, if all its values fit that type.

    With `keep_digits`, a column is not cast to double if it contains an integer that could lose
    precision, such as a long ID. Inference takes a single pass. Other columns are unchanged.
    """
    if not columns:
        return df

    def infer_narrowest_type(text: Column) -> Column:
        n_values = F.count(text)
        type_checks = {
            dtype: F.count(parse(text)) == n_values
            for dtype, parse in NUMBER_PARSERS.items()
        }
        if keep_digits:
            type_checks["double"] &= ~F.bool_or(matches(text, r"-?\d{16,}"))
        return first_matching_label(type_checks)

    text_cols = {name: null_if_missing(quoted(name)) for name in columns}
    inferred_types = zip(
        columns, df.agg(*map(infer_narrowest_type, text_cols.values())).first()
    )
    return df.withColumns(
        {name: text_cols[name].cast(dtype) for name, dtype in inferred_types if dtype}
    )
