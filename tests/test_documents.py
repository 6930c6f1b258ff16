"""Tests for malformed JSON detection against Python's parser, using synthetic corruption."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from seriesflow.plans.countries.tracker import parse_response_bodies
from tests.builders import make_dataframe, make_tracker_body
from tests.comparison import assert_rows_equal


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_malformed_json_detection_matches_python_parser(spark):
    locations = [("AA", "", {"3/1/21": 10, "3/2/21": None}), ("BB", None, {})]
    valid_json = make_tracker_body(
        confirmed=locations, undeclared=locations[:1], deaths=locations[:1]
    )
    edits = ["", *"{}[]\",:\\x0 \t'", "NaN"]
    texts = {
        f"[{valid_json}]",
        f"{valid_json}{valid_json}",
        f'{valid_json},"x":1',
        f'{valid_json},"is_complete":true}}',
    }
    suffixes = [
        '],"x":[2',
        '],"is_complete":true} junk',
        f'],"content":[{valid_json}',
        f",{valid_json}",
    ]
    texts |= {valid_json + suffix for suffix in suffixes}
    for offset in range(len(valid_json) + 1):
        prefix, rest = valid_json[:offset], valid_json[offset:]
        texts |= {
            prefix,
            *(
                prefix + edit + rest[n_deleted:]
                for edit in edits
                for n_deleted in (0, 1)
            ),
        }

    bodies = make_dataframe(
        spark, "response_id int, body string", enumerate(sorted(texts))
    )
    parsed = parse_response_bodies(bodies.withColumn("text", F.col("body")))
    accepted = parsed.filter(F.isnotnull("document")).select("text")
    assert_rows_equal(accepted, [(text,) for text in texts if is_json_object(text)])
