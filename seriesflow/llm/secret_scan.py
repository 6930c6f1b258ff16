"""Detect credentials in text using only SQL expressions, with no shuffle.

Known formats are matched by regex. In addition, every long run of a character class is a
candidate. A candidate is flagged as a secret if the Shannon entropy of any sliding window reaches
its class's threshold, unless it matches the allow-list. Windows that overlap a placeholder are
ignored, but the rest of the run is still scanned.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import any_of, let
from seriesflow.llm.frames import null_to_empty


@dataclass(frozen=True)
class SecretFormat:
    """Regex rule: flag leftmost `pattern` matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag runs of ASCII `characters` if a `window` reaches `min_bits` per character.

    If `is_fallback` is set, skip runs detected by an earlier class with the same window size.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    is_fallback: bool = False


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        "([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)
# Over 90% of random windows reach these thresholds, and a real key spans several windows.
# The single-case thresholds also hold for base32, which uses 32 of those classes' 36 characters.
CHARACTER_CLASSES = (
    CharacterClass("hex_entropy", "0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("base64_entropy", "A-Za-z0-9+/_-", window=20, min_bits=3.8),
    CharacterClass(
        "lower_entropy", "a-z0-9", window=20, min_bits=3.5, is_fallback=True
    ),
    CharacterClass(
        "upper_entropy", "A-Z0-9", window=20, min_bits=3.5, is_fallback=True
    ),
)
# High-entropy false positives: words and paths, numbers, UUIDs and example keys from documentation.
ALLOW_LIST = (
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[0-9]++(?![A-Za-z])|[+/_-])++\z",
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"EXAMPLE(?:KEY)?\z",
)
# Substrings that mark the enclosing alphanumeric token as a placeholder.
PLACEHOLDERS = ("example", "sample", "placeholder", "changeme", "abcdefgh", "01234567")
# Long runs are scanned in segments of this many windows, stopping once one reaches the threshold.
WINDOWS_PER_SEGMENT = 64


def _cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending copies the array, so the sums are built in chunks of about sqrt(n) values.
    """

    def chunk_prefix_sums(initial: Column, chunk: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + value)

        return F.aggregate(chunk, F.array(initial), append_sum)

    chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk_sums = chunk_prefix_sums(
            F.element_at(acc, -1), F.slice(values, start, chunk_size)
        )
        return F.concat(acc, F.slice(chunk_sums, 2, chunk_size))

    sums = F.aggregate(
        F.sequence(F.lit(1), F.size(values), chunk_size),
        F.array(F.lit(0)),
        append_chunk,
    )
    return F.slice(sums, 2, F.size(values))


def peak_entropy(value: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `value`.

    `value` must be ASCII and at least `window` characters long. The state tracks each character's
    count c and the sum of c log c. Each step updates both for the outgoing and incoming characters.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_deltas = F.lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            outgoing = F.get(symbols, index - window)
            incoming = symbols[index]
            counts = state["n"]

            def update_count(count: Column, symbol: Column) -> Column:
                remaining = count - symbol.eqNullSafe(outgoing).cast("int")
                return remaining + (symbol == incoming).cast("int")

            decrement = F.coalesce(
                F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
            )
            total = (
                state["total"]
                - decrement
                + term_deltas[update_count(counts[incoming], incoming) - 1]
            )
            min_total = F.when(index >= window - 1, F.least(total, state["lowest"]))
            return F.struct(
                F.transform(counts, update_count).alias("n"),
                total.alias("total"),
                min_total.alias("lowest"),
            )

        initial_state = F.struct(
            F.array_repeat(F.lit(0), F.array_max(symbols) + 1).alias("n"),
            F.lit(0.0).alias("total"),
            F.lit(None).cast("double").alias("lowest"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    def encode_symbols(characters: Column) -> Column:
        return let(
            F.array_join(F.array_distinct(characters), ""),
            lambda alphabet: F.transform(
                characters, lambda c: F.position(c, alphabet) - 1
            ),
        )

    return (
        math.log2(window)
        - let(let(F.split(value, ""), encode_symbols), min_window_sum) / window
    )


def _find_secret_spans(
    text: Column, pattern: str, kind: str, rank: int, is_secret: Callable
) -> Column:
    """Return spans of `pattern` matches that pass `is_secret`, computing offsets only if any do."""
    empty_spans = F.array().cast(
        "array<struct<start: int, rank: int, end: int, kind: string>>"
    )

    def build_spans(matches: Column, secret_flags: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def to_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            fields = {"start": start, "rank": rank, "end": end, "kind": kind}
            span = F.struct(
                *(F.lit(value).alias(name) for name, value in fields.items())
            )
            return F.when(secret_flags[index], span)

        spans = F.filter(
            F.transform(let(offset_deltas, _cumulative_sums), to_span), F.isnotnull
        )
        return F.when(F.array_contains(secret_flags, True), spans).otherwise(
            empty_spans
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, is_secret), lambda flags: build_spans(matches, flags)
        ),
    )


def _find_format_spans(text: Column, rule: SecretFormat, rank: int) -> Column:
    def is_secret(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    return _find_secret_spans(text, rule.pattern, rule.kind, rank, is_secret)


def _run_entropy(
    run: Column, window: int, threshold: float, placeholders: Sequence[str]
) -> Column:
    """Return a run's peak entropy outside placeholders, stopping once it reaches `threshold`."""
    if placeholders:
        placeholder_pattern = "|".join(map(re.escape, placeholders))
        run = F.regexp_replace(
            run,
            f"(?i)(?<![a-z0-9])(?=[a-z0-9]*?(?:{placeholder_pattern}))[a-z0-9]++",
            " ",
        )
    segment_pattern = rf"(?=(\S{{{window},{window + WINDOWS_PER_SEGMENT - 1}}}))\S{{1,{WINDOWS_PER_SEGMENT}}}"

    def update_peak(peak: Column, segment: Column) -> Column:
        new_peak = F.greatest(peak, F.round(peak_entropy(segment, window), 9))
        return F.when(peak >= threshold, peak).otherwise(new_peak)

    return F.aggregate(
        F.regexp_extract_all(run, F.lit(segment_pattern), 1), F.lit(-1.0), update_peak
    )


def _find_entropy_spans(
    text: Column,
    rule: CharacterClass,
    earlier_rules: Sequence[CharacterClass],
    rank: int,
    allow_list: Sequence[str],
    placeholders: Sequence[str],
) -> Column:
    priority_rules = [
        other
        for other in earlier_rules
        if rule.is_fallback and other.window == rule.window
    ]
    max_threshold = max(other.min_bits for other in [rule, *priority_rules])

    def is_secret(candidate: Column) -> Column:
        def should_report(entropy: Column) -> Column:
            is_already_detected = any_of(
                (entropy >= other.min_bits) & ~candidate.rlike(f"[^{other.characters}]")
                for other in priority_rules
            )
            return (entropy >= rule.min_bits) & ~is_already_detected

        is_allowed = any_of(candidate.rlike(pattern) for pattern in allow_list)
        return ~is_allowed & let(
            _run_entropy(candidate, rule.window, max_threshold, placeholders),
            should_report,
        )

    run_pattern = f"(?<![{rule.characters}])[{rule.characters}]{{{rule.window},}}"
    return _find_secret_spans(text, run_pattern, rule.kind, rank, is_secret)


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and `end` of each secret in `text`.

    Null text yields an empty array. Spans are sorted by start offset, then by the order of
    `formats` and `classes`. Spans of different kinds may overlap. An `allow_list` match suppresses
    the whole run, while a `placeholders` match excludes only the enclosing alphanumeric token.
    Neither suppresses a known format. Even very long texts are scanned in full, in linear time.
    """
    text = null_to_empty("text")
    span_arrays = [
        _find_format_spans(text, rule, rank) for rank, rule in enumerate(formats)
    ]
    span_arrays += [
        _find_entropy_spans(
            text, rule, classes[:index], len(formats) + index, allow_list, placeholders
        )
        for index, rule in enumerate(classes)
    ]
    secrets = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)
