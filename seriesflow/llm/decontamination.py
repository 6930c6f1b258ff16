"""Finding benchmark text in training documents with suffix arrays, and removing those documents.

Each task cuts the documents that it reads into shards, builds a suffix array over the words of each
and binary-searches every suffix of every benchmark item in it. The search needs no shuffle, so hot
sources and groups of copies cost nothing extra. The benchmark is the query set: it reaches the
tasks in blocks of bounded size, with one pass over the corpus for each. A further pass stores only
what it found, and all those findings are joined to the corpus at once.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z in lower case.
Positions count words from 0, and ends are exclusive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import (
    ALPHANUMERIC_TABLE,
    TEXT_BATCH_BYTES,
    Words,
    lists,
    map_texts,
    lookup_word_indices,
    concat_ranges,
    make_struct_array,
    encode_utf8,
)
from seriesflow.llm.frames import (
    N_SALTS,
    unique_column_name,
    join_lookup,
    store,
    with_struct_fields,
)
from seriesflow.llm.suffix_arrays import SuffixArray
from seriesflow.operators.reshape import union_tables

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
ROW_BYTES = 16

_FINDINGS_SCHEMA = """
    n_words bigint,
    n_hit bigint,
    passages array<struct<start: bigint, end: bigint>>,
    matches array<struct<item_id: {}, length: bigint, doc_start: bigint, item_start: bigint>>"""


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Halve `items` until each part is measured to fit `block_bytes`, or is a single item."""
    n_items, size = items.agg(F.count("*"), F.sum(F.length("text") + ROW_BYTES)).first()
    if n_items <= 1 or size <= block_bytes:
        yield items.toArrow()
        return
    in_first_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for half in (in_first_half, ~in_first_half):
        yield from _split_into_blocks(items.filter(half), block_bytes, depth + 1)


def _count_novel_suffixes(item: np.ndarray) -> int:
    """How many suffixes of an item occur nowhere earlier in it. The rest would find nothing new."""
    text = "".join(f" {word:08x}" for word in item.tolist())
    width = 9
    return bisect_left(
        range(0, len(text), width), True, key=lambda at: text.find(text[at:]) < at
    )


def _build_benchmark_suffixes(block: pa.Table, window: int) -> dict:
    """The words of a block of items, and those of their suffixes that can fill a window."""
    words = Words.split(block["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    numbers = np.arange(block.num_rows)
    shortest = np.minimum(words.counts, window)
    novel = map(_count_novel_suffixes, np.split(words.ids, words.bounds[1:]))
    n_suffixes = np.minimum(
        words.counts - shortest + 1, np.fromiter(novel, int, block.num_rows)
    )
    return {
        "item_ids": block["item_id"].combine_chunks(),
        "item_starts": words.bounds[:-1] + numbers,
        "vocabulary": words.vocabulary,
        "words": np.insert(words.ids, words.bounds[1:], -1),
        "starts": concat_ranges(words.bounds[:-1] + numbers, n_suffixes),
        "items": np.repeat(numbers, n_suffixes),
        "shortest": np.repeat(shortest, n_suffixes),
    }


def _search_shard(texts: pa.Array, test: dict) -> pa.StructArray:
    words = Words.split(texts, ALPHANUMERIC_TABLE)
    numbers = np.arange(len(texts) + 1)
    # Every document ends in a symbol of its own, so no match runs on into the next.
    ends = len(words.vocabulary) + numbers[:-1]
    bounds = words.bounds + numbers
    shard = SuffixArray.build(np.insert(words.ids, words.bounds[1:], ends))
    symbols = np.append(lookup_word_indices(test["vocabulary"], words.vocabulary), -1)[
        test["words"]
    ]

    starts = test["starts"]
    items = test["items"]
    n_items = len(test["item_ids"])
    reach = np.zeros(bounds[-1], np.int64)
    longest = np.empty((4, 0), np.int64)
    for suffixes, positions, length in shard.matches(
        symbols, starts, items, test["shortest"]
    ):
        reach[positions] = positions + length
        docs = np.searchsorted(bounds, positions, "right") - 1
        found = np.stack([docs, suffixes, positions, np.full_like(docs, length)])
        longest = np.hstack([found[:, np.argsort(positions)], longest])
        pairs = longest[0] * n_items + items[longest[1]]
        longest = longest[:, np.unique(pairs, return_index=True)[1]]

    is_hit = np.maximum.accumulate(reach) > np.arange(len(reach))
    edges = np.flatnonzero(np.diff(is_hit, prepend=False))
    docs, suffixes, positions, lengths = longest
    edge_starts = bounds[np.searchsorted(bounds, edges[::2], "right") - 1]
    passages = make_struct_array(
        start=edges[::2] - edge_starts, end=edges[1::2] - edge_starts
    )
    matches = make_struct_array(
        item_id=test["item_ids"].take(items[suffixes]),
        length=lengths,
        doc_start=positions - bounds[docs],
        item_start=starts[suffixes] - test["item_starts"][items[suffixes]],
    )
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.add.reduceat(is_hit, bounds[:-1], dtype=np.int64),
        passages=lists(np.searchsorted(edges[::2], bounds), passages),
        matches=lists(np.searchsorted(docs, numbers), matches),
    )


def _merge_findings(first: Column, second: Column) -> Column:
    """The findings `first` of a document, with the passages and matches of `second` added."""

    def add(merged: Column, passage: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        longer = last.withField("end", F.greatest(last["end"], passage["end"]))
        extended = F.array_append(F.slice(merged, 1, F.size(merged) - 1), longer)
        return F.when(passage["start"] <= last["end"], extended).otherwise(
            F.array_append(merged, passage)
        )

    both = F.sort_array(F.concat(first["passages"], second["passages"]))
    passages = F.aggregate(both, F.slice(both, 1, 0), add)
    n_hit = F.aggregate(
        passages, F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"]
    )
    return F.struct(
        first["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        passages.alias("passages"),
        F.concat(first["matches"], second["matches"]).alias("matches"),
    )


def _salted_text_key(docs: DataFrame) -> Column:
    """What names a text in every pass. Its copies are dealt over many keys by their `doc_id`."""
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(0)
    salt = F.pmod(F.xxhash64(doc_id), F.lit(N_SALTS))
    return F.concat_ws(":", F.sha2(encode_utf8("text"), 256), salt)


def _merge_block_hits(
    rows: DataFrame, name: str, hits: Sequence[DataFrame]
) -> DataFrame:
    """Add to the findings in column `name` what other blocks `found` under each `key`."""

    def gathered(field: str) -> Column:
        return F.sort_array(F.flatten(F.collect_list(F.col("found")[field]))).alias(
            field
        )

    # A key has at most one row per block. Stored, their size decides whether they are broadcast.
    per_key = (
        union_tables(*hits)
        .groupBy("key")
        .agg(gathered("passages"), gathered("matches"))
    )
    own, key = F.col(name), _salted_text_key(rows)
    return join_lookup(
        rows,
        store(per_key, "further-hits"),
        lambda hit: key == hit["key"],
        lambda hit: {
            name: F.when(hit.isNull(), own).otherwise(_merge_findings(own, hit))
        },
    )


def _searched(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int, block_bytes: int
) -> DataFrame:
    """`docs` with their findings in the struct column `name`."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select("item_id", encode_utf8("text").alias("text")).distinct()
    result_type = _FINDINGS_SCHEMA.format(
        items.schema["item_id"].dataType.simpleString()
    )

    def search(block: pa.Table) -> tuple[Column, Broadcast]:
        test = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_suffixes(block, window)
        )
        # A shard no smaller than the block keeps the searches cheaper than the sort.
        shard_bytes = max(TEXT_BATCH_BYTES, block.nbytes)
        found = map_texts(
            lambda texts: _search_shard(texts, test.value),
            "text",
            result_type,
            shard_bytes,
        )
        return found, test

    def stored_hits(found: Column, test: Broadcast) -> DataFrame:
        searched = docs.select(
            _salted_text_key(docs).alias("key"), found.alias("found")
        )
        hits = store(searched.filter(F.col("found.n_hit") > 0).distinct(), "block-hits")
        test.unpersist()
        return hits

    searches = map(search, _split_into_blocks(items, block_bytes))
    first, _ = next(searches)
    rows = docs.withColumn(name, first)
    hits = [stored_hits(*further) for further in searches]
    return _merge_block_hits(rows, name, hits) if hits else rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to `docs` what their `text` shares verbatim with `benchmark` (`item_id`, `text`).

    A match counts from `window` words on; an item of fewer words must match whole. Adds `n_words`,
    `n_hit` (the words inside any match), `passages` (their ranges) and `matches`: for each item
    its longest match, the earliest of equally long ones, with its start on both sides.

    Null and empty texts have no words and match nothing, and an empty benchmark hits nothing.
    Repeated benchmark rows count once, and repeated documents each get their findings. An item
    without an id matches like any other. A very long text is searched whole, as a shard of its own.
    `docs` is read once for every `block_bytes` of the benchmark, and must give the same rows.
    """
    name = unique_column_name(docs)
    rows = _searched(docs, benchmark, name, window, block_bytes)
    return with_struct_fields(rows, F.col(name)).drop(name)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of `docs`, unchanged, in which `find_contamination` finds no match."""
    name = unique_column_name(docs)
    rows = _searched(docs, benchmark, name, window, block_bytes)
    return rows.filter(F.col(name)["n_hit"] == 0).drop(name)


def get_longest_matches(findings: DataFrame) -> DataFrame:
    """For each leaked item, its longest match in the whole corpus and its number of `n_matches`.

    `findings` comes from `find_contamination`. Ties go to the smallest `doc_id`.
    """
    length = F.col("length")
    place = F.struct(
        (-length).alias("rank"), "doc_id", "doc_start", "item_start", length
    )
    return (
        findings.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(F.min(place).alias("best"), F.count("*").alias("n_matches"))
        .select("item_id", "best.*", "n_matches")
        .drop("rank")
    )
