"""Tests for loading deliveries without a declared schema. The malformed files are synthetic."""

from __future__ import annotations

from seriesflow.plans.deliveries.typed_feed import load_typed_feed
from tests.builders import hour
from tests.comparison import assert_rows_equal


def deliveries(*contents):
    return [
        (n, hour(n), "regional_reports", None, "u", content)
        for n, content in enumerate(contents)
    ]


def test_infers_first_column_type_compatible_with_all_files(spark, land, warehouse):
    files = deliveries(
        b'n,x.y,,n,note\n-1,2,skipped,skipped," 7"\n"NA",,,,"a\nb"\n1,2\n',
        b'file_id,x.y,N\r\n1234567890123456789,1.5e1,2021-03-01\r\n\r\n1,text,"open',
        b"unused\n",
        None,
    )
    assert_rows_equal(
        load_typed_feed(spark, land(landed_files=files), warehouse),
        [
            (0, 1, "n", "bigint", -1, None, None),
            (0, 1, "x.y", "double", None, 2.0, None),
            (0, 1, "note", "string", None, None, " 7"),
            (0, 2, "note", "string", None, None, "a\nb"),
            (1, 1, "file_id", "double", None, 1234567890123456789.0, None),
            (1, 1, "x.y", "double", None, 15.0, None),
            (1, 1, "N", "string", None, None, "2021-03-01"),
        ],
    )
    table = warehouse.table("typed_reports")
    assert table.read().columns[2:] == ["N", "file_id_", "n_", "note", "unused", "x.y"]
    quarantined_df = warehouse.quarantine("typed_reports").read().drop("record")
    assert_rows_equal(
        quarantined_df, [(0, 3, "wrong field count"), (1, 2, "unclosed quote")]
    )

    load_typed_feed(spark, land(landed_files=deliveries(b"n\nx\n")), warehouse)
    assert_rows_equal(table.read(), [(0, 1, "x")])
