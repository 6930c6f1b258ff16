"""Small test corpora. All texts, toxic words and addresses in them are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {"doc_id": ID, "text": TEXT, "source": TEXT},
    "benchmark": {"item_id": ID, "text": TEXT},
    "labels": {"doc_id": ID, "toxic": pa.int32()},
    "pages": {"page_id": ID, "url": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "_helper",
        "_HELPER_",
        "_bucket",
        "row",
        "key",
        "size",
        "score",
        "weight",
        "count",
        "group",
    ),
    *(
        "n_words",
        "matches",
        "secrets",
        "copies",
        "target",
        "host",
        "rule",
        "pivots",
        "a.b",
        "a b",
    ),
    *(
        "form",
        "output",
        "n_units",
        "node",
        "digest",
        "origin",
        "words",
        "A",
        "part",
        "_salt",
    ),
    *("_doc_id", "_text_hash"),
]
TOXIC_WORDS = ["grobnak", "snivelwort", "dunderquat", "plonkwit"]


def random_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def inject_words(text: str, words: Sequence[str], seed: int = 0) -> str:
    """Replace randomly chosen words in `text` with `words`."""
    tokens = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), len(words)), words
    ):
        tokens[index] = word
    return " ".join(tokens)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize `text` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build a corpus table in Arrow format. Omitted columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(
    spark: SparkSession, name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a corpus table as a DataFrame with at most three partitions."""
    return spark.createDataFrame(table(name, list(rows))).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(corpus_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every corpus table with the `CONFLICTING_COLUMNS` added. Omitted tables are empty.

    A document's `lang` is copied from its source, and label `quality` cycles through 0, 1 and null.
    """
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        if name == "documents":
            arrow_table = arrow_table.append_column("lang", arrow_table["source"])
        if name == "labels":
            quality_labels = [(0, 1, None)[i % 3] for i in range(len(arrow_table))]
            arrow_table = arrow_table.append_column(
                "quality", pa.array(quality_labels, pa.int32())
            )
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(arrow_table), TEXT)
            )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, name: str) -> list[tuple]:
    """Read a corpus table as tuples, selecting only the columns declared in `SCHEMAS`."""
    arrow_table = pq.read_table(
        f"{corpus_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build edge cases: nulls in every column, duplicate rows and IDs, and unusual texts.

    The texts include empty, very large and non-ASCII strings.
    """
    leaked_text = random_text(-1, 25)
    duplicate_text = random_text(-2, 120)
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "ONE",
            "one two",
            "É é İ ß\u00a0ΟΔΟΣ 😀 \x00 漢字",
        ),
        *(
            duplicate_text,
            duplicate_text.upper(),
            inject_words(duplicate_text, ["x"]),
            f"Before: {leaked_text}, and after.",
        ),
        *(
            random_text(-3, 40_000, 5_000),
            "z" * 50_000,
            "la " * 3_000,
            '"quoted" <|endoftext|> it\'s',
        ),
    ]
    urls = [
        *(None, "", "example.org/es/", "http://org", "http://a.ORG/", "://", "x:///a"),
        *("https://Example.org/en/12?x=://", "https://notexample.org/es/1#a.com/de/"),
        *("http://a.com:80/de/", "http://É.COM/de/\n", "http://a.com/DE/"),
        *("http://a.net?b.com/de/", "http://ads-1.a.com/fr/", "http://m.ads.net"),
        *("http://a.com/de/", "http://a.com/de/" + "long/" * 20_000),
    ]
    clean_docs = [(100 + n, random_text(100 + n, 60), "hot") for n in range(40)]
    toxic_docs = [
        (200 + n, inject_words(random_text(200 + n, 60), TOXIC_WORDS[:3]), "É")
        for n in range(15)
    ]
    return {
        "documents": [
            *((n, text, [None, "a", "B"][n % 3]) for n, text in enumerate(texts)),
            *(clean_docs + toxic_docs + clean_docs[:1]),
            *((None, duplicate_text, "a"), (None, None, None)),
            *((-5, random_text(5, 30), ""), (-5, "one two", "a")),
            (2**63 - 1, "", "only empty"),
        ],
        "benchmark": [
            *(
                (10, leaked_text),
                (10, leaked_text),
                (9, leaked_text[30:]),
                (None, "one two"),
                (3, None),
                (4, "?!"),
            ),
            *((5, "la " * 12), (6, "ONE")),
        ],
        "labels": [
            *((doc_id, 0) for doc_id, *_ in clean_docs),
            *((doc_id, 1) for doc_id, *_ in toxic_docs),
            *((0, 0), (1, None), (None, 1), (200, 0), (999, 1)),
        ],
        "pages": [*enumerate(urls), (15, urls[15]), (None, "ftp://com/fr/")],
        "embeddings": [
            *(
                (0, [1, 0]),
                (1, [2, 0]),
                (2, [1, 0]),
                (2, [1, 0]),
                (3, [0, 1]),
                (-50, [-1, 0]),
            ),
            *((None, [1, 0]), (50, None), (100, [0, 0]), (4, []), (5, [1, None])),
            *((6, [math.nan, 1]), (7, [math.inf, 1]), (8, [1, 2, 3])),
        ],
    }
