"""Each pipeline stage transforms the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seriesflow.llm.frames import read_table, store
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_tables


def test_each_stage_produces_expected_rows(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    input_dtypes = docs.dtypes
    ids = {"start": Counter(row[0] for row in make_edge_case_tables()["documents"])}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, odd_corpus), name)
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert ids["start"] - ids["toxicity"] == Counter(range(200, 215))
    assert ids["toxicity"] - ids["near_duplicates"] == Counter([4, 5, 8, 9, 100])
    assert ids["near_duplicates"] - ids["decontamination"] == Counter([-5, 3, 10, 13])
    assert ids["mixing"] <= ids["decontamination"] + ids["decontamination"]
    assert ids["mixing"][101] == 2
    assert ids["sharding"] == ids["mixing"]
    assert docs.dtypes == [*input_dtypes, ("shard", "int"), ("slot", "bigint")]
    assert all(docs.first()[name] == name for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("folder", ["blank_corpus", "empty_corpus"])
def test_corpus_without_words_produces_no_shards(request, spark, folder):
    assert corpus_pipeline.run(spark, request.getfixturevalue(folder)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_duplicate_rows_and_column_name_conflicts(
    spark, odd_corpus, name, stage
):
    clean_id, toxic_id, contaminated_id = 101, 200, 10
    docs = read_table(spark, odd_corpus, "documents")
    docs = docs.withColumns({column: F.lit("taken") for column in ("shard", "slot")})
    result = stage(spark, docs.union(docs), odd_corpus)
    rows = result.select("doc_id", "shard", "slot").collect()
    ids = Counter(row.doc_id for row in rows)
    expected = {
        "toxicity": [2, 0, 2],
        "near_duplicates": [1, 1, 1],
        "decontamination": [2, 2, 0],
        "mixing": [4, 4, 4],
        "sharding": [2, 2, 2],
    }
    assert [ids[clean_id], ids[toxic_id], ids[contaminated_id]] == expected[name]
    assert result.columns == docs.columns
    assert len({row[1:] for row in rows}) == (len(rows) if name == "sharding" else 1)
