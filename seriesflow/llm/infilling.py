"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

Each text is split at two line, word or character boundaries and the middle is moved to the end, so
that a left-to-right model learns to infill. Cut points are found in the raw bytes without decoding
or tokenizing the text; see `byte_marks`. The UDF returns only offsets, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import any_of, first_matching_label
from seriesflow.llm.batches import (
    get_bytes_and_offsets,
    make_struct_array,
    iter_text_slices,
    encode_utf8,
)
from seriesflow.llm.byte_marks import (
    UnitBoundaries,
    to_uint64_words,
    character_ends,
    line_ends,
    word_ends,
)
from seriesflow.llm.frames import unique_column_name, null_to_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
UNIT_BOUNDARY_FINDERS = {
    "line": line_ends,
    "word": word_ends,
    "character": character_ends,
}
_CUTS_SCHEMA = """
    n_units bigint, prefix_bytes int, middle_bytes int, prefix_chars bigint, middle_chars bigint"""


@dataclass(frozen=True)
class InfillingConfig:
    """Split unit, sampling rates and sentinel tokens for the FIM transformation.

    About `percent` of the texts are transformed. Of those, `spm_percent` start with the suffix and
    the rest with the prefix. The `sentinels` precede the prefix, suffix and middle, respectively.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 0
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_FINDERS:
            raise ValueError(
                f"The unit must be one of {', '.join(UNIT_BOUNDARY_FINDERS)}."
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("Percentages lie between 0 and 100.")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                "Sentinels that can overlap would make the output ambiguous."
            )

    def draws(self, doc_id: Column) -> list[Column]:
        """Return four pseudorandom 32-bit integers derived only from the seed and `doc_id`."""
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), null_to_empty(doc_id.cast("string"))), 256
        )
        return [
            F.conv(digest.substr(start, 8), 16, 10).cast("bigint")
            for start in (1, 9, 17, 25)
        ]


def find_cuts(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.StructArray:
    """Find two cuts per UTF-8 text, after `draw % (n_units + 1)` units for each row of `draws`."""
    data, bounds = get_bytes_and_offsets(texts)
    packed_bytes = to_uint64_words(data)
    starts = bounds[:-1]
    units = UnitBoundaries(UNIT_BOUNDARY_FINDERS[unit](packed_bytes), bounds)
    characters = UnitBoundaries(character_ends(packed_bytes), bounds)
    unit_offsets = units.count_before(bounds)
    n_units = np.diff(unit_offsets)
    cuts = units.place_after(unit_offsets[:-1] + np.sort(draws % (n_units + 1), axis=0))
    byte_offsets = np.vstack([starts, cuts])
    n_bytes = np.diff(byte_offsets, axis=0).astype(np.int32)
    n_chars = np.diff(characters.count_before(byte_offsets), axis=0)
    return make_struct_array(
        n_units=n_units,
        prefix_bytes=n_bytes[0],
        middle_bytes=n_bytes[1],
        prefix_chars=n_chars[0],
        middle_chars=n_chars[1],
    )


def _compute_cuts(
    text: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    @F.arrow_udf(_CUTS_SCHEMA)
    def find_cuts_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *draw_arrays in batches:
            draws = np.vstack([array.to_numpy() for array in draw_arrays])
            for chunk in iter_text_slices(texts):
                yield find_cuts(texts[chunk], draws[:, chunk], unit)

    return find_cuts_udf(encode_utf8(text), first_draw, second_draw)


def _format_fim_text(
    text: Column, cuts: Column, form: Column, config: InfillingConfig
) -> Column:
    data = encode_utf8(text)
    prefix_bytes = cuts["prefix_bytes"]
    middle_bytes = cuts["middle_bytes"]
    segments = (
        F.substr(data, F.lit(1), prefix_bytes),
        F.substr(data, prefix_bytes + middle_bytes + 1),
        F.substr(data, prefix_bytes + 1, middle_bytes),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), segment.cast("string"))
        for sentinel, segment in zip(config.sentinels, segments)
    )
    return (
        F.when(form == PSM, F.concat(prefix, suffix, middle))
        .when(form == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding `output`, `form`, `n_units`, `prefix_chars` and `middle_chars`.

    A line includes its line feed, and a word its trailing ASCII whitespace; leading whitespace is
    also a unit. Characters are code points. Any segment may be empty. Texts that are null, empty or
    contain a sentinel stay `plain`, with null lengths. Random draws are derived from `doc_id`, so
    duplicate rows, reruns and task retries give the same result; rows with a null id share draws.
    A very long text is processed whole and needs about ten times its size in memory.
    """
    text = null_to_empty("text")
    cuts_col = unique_column_name(docs)
    first_draw, second_draw, fim_draw, spm_draw = config.draws(F.col("doc_id"))
    is_ineligible = (text == "") | any_of(
        text.contains(sentinel) for sentinel in config.sentinels
    )
    form_conditions = {
        PLAIN: is_ineligible | (fim_draw % 100 >= config.percent),
        SPM: spm_draw % 100 < config.spm_percent,
    }
    cuts, form = F.col(cuts_col), F.col("form")
    lengths = {
        field: F.when(form != PLAIN, cuts[field])
        for field in ("prefix_chars", "middle_chars")
    }
    output = _format_fim_text(text, cuts, form, config)
    return (
        docs.withColumn(
            cuts_col, _compute_cuts(text, first_draw, second_draw, config.unit)
        )
        .withColumn("form", first_matching_label(form_conditions, otherwise=PSM))
        .withColumns({"n_units": cuts["n_units"], **lengths, "output": output})
        .drop(cuts_col)
    )


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `output` and `form` produced by `fill_in_middle`."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels
    context = F.substring_index(output, middle_sentinel, 1)
    middle = F.substring_index(output, middle_sentinel, -1)

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(context, start_sentinel, -1), end_sentinel, 1
        )

    prefix = extract_segment(prefix_sentinel, suffix_sentinel)
    suffix = extract_segment(suffix_sentinel, prefix_sentinel)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))
