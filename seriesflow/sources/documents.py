"""Parsers for downloaded JSON documents with a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import evaluate_once, let
from seriesflow.functions.text import UTF_8, decode_text

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# A random JSON key, so that input documents cannot forge it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add `document`: `text` parsed as the struct `schema`, or null if it is not a JSON object.

    `from_json` ignores trailing content after a complete document. To detect it, the text is
    wrapped in an envelope, as the first element of an array whose second element must be a sentinel
    that the input cannot forge.

    `from_json` also reports syntax errors and type mismatches the same way, and drops the entire
    map containing a mismatched value. The rare document with an error therefore gets a syntax-only
    check. If that passes, it is parsed as strings and cast, which nulls only the mismatched value.
    """
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{_SENTINEL}":true}}],"is_complete":true}}'
    envelope = F.concat(F.lit(prefix), text, F.lit(suffix))
    array_schema = (
        f"array<struct<{_SENTINEL}: boolean, {schema.strip().removeprefix('struct<')}>"
    )

    def parse_envelope(*fields: str) -> Column:
        envelope_schema = ", ".join([*fields, "is_complete boolean", "error string"])
        return F.from_json(envelope, envelope_schema, _JSON_OPTIONS)

    def is_valid(parsed: Column) -> Column:
        return parsed["is_complete"] & parsed["error"].isNull()

    parsed = F.col("_parsed")
    content = F.col("_content")
    as_strings = parse_envelope(
        f"{_SENTINEL} {array_schema.replace('bigint', 'string')}"
    )[_SENTINEL]
    content_expr = F.when(is_valid(parsed), parsed[_SENTINEL]).when(
        let(parse_envelope(), is_valid), as_strings.try_cast(array_schema)
    )
    document = F.when(F.get(content, 1)[_SENTINEL], content[0].dropFields(_SENTINEL))
    return (
        df.withColumn("_parsed", parse_envelope(f"{_SENTINEL} {array_schema}"))
        .withColumn("_content", content_expr)
        .withColumn("document", evaluate_once(document))
        .drop("_parsed", "_content")
    )


def read_bindings(files: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Flatten SPARQL JSON results into one row per binding, with a string column per variable.

    `pos` is the binding's index. A payload that is null or not a JSON object produces a single row
    with `is_malformed` set to true.
    """
    binding_fields = ", ".join(
        f"`{variable}`: struct<value: string>" for variable in variables
    )
    schema = f"struct<results: struct<bindings: array<struct<{binding_fields}>>>>"
    passthrough = [name for name in files.columns if name != "payload"]
    return (
        with_parsed_json(files, decode_text(F.col("payload"), UTF_8), schema)
        .select(
            *passthrough,
            F.isnull("document").alias("is_malformed"),
            F.posexplode_outer("document.results.bindings").alias("pos", "binding"),
        )
        .filter(F.col("is_malformed") | F.isnotnull("pos"))
        .select(
            *passthrough,
            "is_malformed",
            "pos",
            *(
                F.col("binding")[variable]["value"].alias(variable)
                for variable in variables
            ),
        )
    )
