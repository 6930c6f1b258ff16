"""The filter audit matches a brute-force run of the filters in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesflow import plain_sql
from seriesflow.llm import queries
from seriesflow.llm.filter_audit import (
    MAX_FILTERS,
    audit_filters,
    find_cheapest_orders,
    with_duplicate_flag,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_corpus_df, add_conflicting_columns, write_corpus


def audit_all_filter_orders(docs, names, separator=""):
    """Compute the expected audit rows from (part, failed filters, loss flags) document tuples."""
    steps, totals = [], Counter()
    for part in {doc[0] for doc in docs}:
        part_docs = [doc[1:] for doc in docs if doc[0] == part]
        for order in permutations(names):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [
                    loss_flags for failed, loss_flags in remaining if name in failed
                ]
                remaining = [doc for doc in remaining if name not in doc[0]]
                n_failing = sum(name in failed for failed, _ in part_docs)
                n_unique = sum(failed == {name} for failed, _ in part_docs)
                losses = [
                    sum(loss_flags[i] for loss_flags in removed)
                    for i in range(len(part_docs[0][1]))
                ]
                totals[part, name] += len(removed)
                counts = (
                    len(remaining),
                    len(removed),
                    n_failing - len(removed),
                    n_unique,
                    *losses,
                )
                steps.append((name, (part, separator.join(order), step, *counts)))
    return [(*row, totals[row[0], name]) for name, row in steps]


def evaluate_document_filters(corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    positive_id_sets = [
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    ]
    ids_by_text = {}
    for doc in docs:
        ids_by_text.setdefault(doc["text"] or "", set()).add(doc["doc_id"])
    for doc in docs:
        text, doc_id = doc["text"] or "", doc["doc_id"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc_id is not None and doc_id > min(ids_by_text[text] - {None}),
        }
        failed = {name for name in fails if fails[name]}
        yield doc["lang"] or "", failed, [
            doc_id in positive_ids for positive_ids in positive_id_sets
        ]


def test_query_matches_brute_force_and_sql(spark, corpus):
    result = queries.filter_interactions(spark, corpus)
    assert_rows_equal(
        result,
        audit_all_filter_orders(list(evaluate_document_filters(corpus)), "ABCDE"),
    )
    assert_matches_sql(result, plain_sql.load("filter_interactions"), corpus)


def test_filter_threshold_boundaries(spark, tmp_path):
    words = [f"w{i:03d}" for i in range(200)]
    clean = " ".join(words) + " "
    texts = {
        "passes": [clean, " ".join(words[:100] * 2), clean.replace("w", "W", 30)],
        "A": [" ".join(words[1:])],
        "B": [" ".join(words[:99] * 2 + words[:2])],
        "C": [clean.replace("w", "W", 31).replace("w", "😀")],
        "D": [clean + "|"],
        "E": [clean],
    }
    rows = [(text, part) for part in texts for text in texts[part]]
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, *row) for n, row in enumerate(rows)]
    )
    steps = queries.filter_interactions(spark, corpus_dir).filter(
        "filter_order = 'ABCDE'"
    )
    actual = steps.filter("removed > 0").select(
        "part", "step", "unique_fails", "shapley"
    )
    assert_rows_equal(
        actual, [(name, step, 1, 120) for step, name in enumerate("ABCDE", start=1)]
    )


@pytest.mark.parametrize("names", [["only"], ["short", "loud", "junk"], list("uvwxyz")])
def test_audits_arbitrary_filters(spark, names):
    rng = random.Random(len(names))
    areas = rng.choices([None, "", "hot", "hot"], k=60)
    rows = [
        (area, *rng.choices([True, False, None], k=len(names) + 1)) for area in areas
    ]
    schema = ", ".join(
        ["area string", *(f"{name} boolean" for name in ["dear", *names])]
    )
    failures = {name: F.col(name) for name in names}
    losses = {"dear_lost": F.col("dear")}
    docs = add_conflicting_columns(spark.createDataFrame(rows * 2, schema))
    audit = audit_filters(docs, failures, F.col("area"), losses, " > ")
    assert audit.filter("split(filter_order, ' > ')[step - 1] != filter").isEmpty()
    evaluated_docs = [
        (area, {name for name, fails in zip(names, flags) if fails}, [bool(loss_flag)])
        for area, loss_flag, *flags in rows * 2
    ]
    columns = [name for name in audit.columns if name not in ("filter", "shapley")]
    assert_rows_equal(
        audit.select(*columns, "shapley"),
        audit_all_filter_orders(evaluated_docs, names, " > "),
    )


def test_weighted_rows_are_equivalent_to_repeated_rows(spark):
    rows = [
        ("x", "ab", 3),
        ("x", "b", 40),
        ("x", "", 5),
        ("x", "ac", None),
        ("y", "c", 2),
    ]
    docs = spark.createDataFrame(rows, "area string, failed string, n_tokens int")
    failures = {name: F.col("failed").contains(name) for name in "abc"}
    losses = {"long_lost": F.col("n_tokens") > 4}
    audit = audit_filters(
        docs, failures, F.col("area"), losses, weight=F.col("n_tokens")
    )
    tokens = [
        (area, {*failed}, [n > 4]) for area, failed, n in rows for _ in range(n or 0)
    ]
    columns = [name for name in audit.columns if name not in ("filter", "shapley")]
    assert_rows_equal(
        audit.select(*columns, "shapley"), audit_all_filter_orders(tokens, "abc")
    )


def test_cheapest_order_can_end_with_most_selective_filter(spark):
    # In part x, filter a removes the most rows, but b or c also removes each of them.
    failed = ["ab"] * 3 + ["b"] * 2 + ["ac"] * 3 + ["c"] * 2
    rows = [*(("x", names) for names in failed), (None, "c"), (None, "")]
    docs = spark.createDataFrame(rows, "area string, failed string")
    failures = {name: F.col("failed").contains(name) for name in "abc"}
    audit = audit_filters(docs, failures, F.col("area"))
    equal_cost_orders = find_cheapest_orders(audit, dict.fromkeys("abc", 1))
    assert_rows_equal(
        equal_cost_orders,
        [("x", "bca", 10 + 5, 10 + 5 + 2), (None, "cab", 2 + 1 + 1, 2 + 2 + 2)],
    )
    assert_rows_equal(
        find_cheapest_orders(audit, {"b": 7}),
        [("x", "acb", 14, 70), (None, "acb", 7, 14)],
    )


def test_rejects_invalid_audit_arguments(spark):
    df, always_fails = spark.range(1), F.lit(True)
    for n_filters in (0, MAX_FILTERS + 1):
        with pytest.raises(ValueError, match="filters"):
            audit_filters(
                df, {str(n): always_fails for n in range(n_filters)}, F.col("id")
            )
    with pytest.raises(ValueError, match="kept"):
        audit_filters(df, {"a": always_fails}, F.col("id"), {"Kept": always_fails})


def test_only_larger_ids_are_flagged_as_duplicates(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "b"),
        (5, None),
        (6, None),
    ]
    flagged = with_duplicate_flag(
        add_conflicting_columns(make_corpus_df(spark, "documents", rows)), "text"
    )
    assert_rows_equal(
        flagged.select("doc_id", "is_copy"), [(n, n == 3) for n, _ in rows]
    )
