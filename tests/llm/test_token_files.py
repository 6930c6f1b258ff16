"""Token files round-trip the exact token IDs that the tokenizer produces for each full text."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesflow.llm.queries import TOKENIZER_FILE, tokenized_documents
from seriesflow.llm.sequence_files import SequenceFile
from seriesflow.llm.token_files import TokenFiles
from seriesflow.llm.tokenizing import Encoder, encodes_word_by_word
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_corpus_df, random_text, read_rows

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aB1'sΣé\u0301.,-\" \t\n\x0b\x1c\x85\u00a0\u2003\x00😀",
    "<|endoftext|>",
    "'ll",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    assert encodes_word_by_word(tokenizer)
    return Encoder(tokenizer.to_str(), np.uint16, by_word=True)


def test_round_trip(spark, corpus, tokenizer):
    rows = tokenized_documents(spark, corpus).orderBy("start").collect()
    encoded = [
        (n, [*encode_text(tokenizer, text), 1])
        for n, text, _ in read_rows(corpus, "documents")
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [(n, len(ids), zlib.crc32(np.array(ids, "<u4"))) for n, ids in encoded],
    )
    sort_keys = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_cache_preserves_token_ids(tokenizer, word_encoder, texts):
    ids, counts = word_encoder.encode(pa.array(texts, pa.binary()))
    actual = [chunk.tolist() for chunk in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(50_256, np.uint16), (70_000, np.uint32)]
)
def test_sequence_reads_are_zero_copy(spark, tmp_path, end_id, id_type):
    texts = [random_text(n, 5 * n) for n in range(120)]
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert not encodes_word_by_word(tokenizer)
    docs = make_corpus_df(spark, "documents", reversed(list(enumerate(texts))))
    output_dir = tmp_path / "a b"
    files = TokenFiles.write(
        docs, str(output_dir), tokenizer_file, end_id, 8, file_tokens=3_000
    )
    # Simulate a partial file left behind by a failed task attempt.
    Path(output_dir, "tokens-000000-0000-lost.arrow").write_bytes(b"ARROW1")

    stream = []
    for entry in files.manifest().orderBy("start").collect():
        with SequenceFile.open(f"{output_dir}/{entry.file}") as file:
            allocated = pa.total_allocated_bytes()
            sequences = [file.sequence(i) for i in range(entry.n_sequences)]
            assert pa.total_allocated_bytes() <= allocated
            assert entry.start == len(stream)
            for ids, mask in sequences:
                assert (len(ids), len(mask), ids.dtype) == (8, 8, id_type)
                stream += ids[mask.to_pylist()].tolist()
    assert stream == [
        token for text in texts for token in [*encode_text(tokenizer, text), end_id]
    ]
    assert files.documents().count() == len(texts)
    with pytest.raises(FileExistsError):
        TokenFiles.write(docs, str(output_dir), tokenizer_file, end_id)
