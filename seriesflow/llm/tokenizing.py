"""Encode batches of text with the `tokenizers` library."""

from __future__ import annotations

import json
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seriesflow.llm.batches import (
    IDENTITY_TABLE,
    Words,
    sizes_to_offsets,
    get_bytes_and_offsets,
    iter_text_slices,
)

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
# While encoding, `tokenizers` uses about 100 times the input size in memory.
BYTES_PER_BATCH = 1 << 18

# Normalizers whose output for a word does not depend on its position in the text.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PROBE_TEXT = " It's a\ttest,\n\n of  12 34\x0bÉ ́x\x0cΟΔΟΣ\r\n- - 漢 字 "


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether encoding each word separately gives the same ids as encoding the full text."""
    normalizer = json.loads(tokenizer.to_str())["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if not tokenizer.pre_tokenizer or getattr(tokenizer.model, "dropout", None):
        return False

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in steps
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
        and pre_tokenize(_PROBE_TEXT)
        == [*chain.from_iterable(map(pre_tokenize, _PROBE_TEXT.split()))]
    )


class Encoder:
    """Per-task tokenizer. If `by_word` is set, it encodes distinct words and caches their ids."""

    def __init__(
        self, tokenizer_json: str, id_type: type[np.unsignedinteger], by_word: bool
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type, self._by_word = id_type, by_word
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the count per text."""
        if not self._by_word:
            return self._encode_each(texts)
        words = Words.split(texts, IDENTITY_TABLE)
        packed_ids = self._look_up(words.vocabulary)
        token_ids = np.frombuffer(
            get_bytes_and_offsets(packed_ids.take(words.ids))[0], self._id_type
        )
        return (
            token_ids,
            words.sum_per_text(np.diff(get_bytes_and_offsets(packed_ids)[1]))
            // token_ids.itemsize,
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, self._id_type)]
        counts = []
        for chunk in iter_text_slices(texts, BYTES_PER_BATCH):
            decoded = [
                text.decode(errors="replace") for text in texts[chunk].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            id_chunks.append(
                np.fromiter(chain.from_iterable(ids_per_text), self._id_type)
            )
            counts += map(len, ids_per_text)
        return np.concatenate(id_chunks), np.array(counts, np.int64)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes, encoding only the cache misses."""
        words = vocabulary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        is_cache_miss = np.equal(packed_ids, None)
        token_ids, counts = self._encode_each(vocabulary.filter(is_cache_miss))
        data = token_ids.tobytes()
        offsets = sizes_to_offsets(counts * token_ids.itemsize).tolist()
        packed_ids[is_cache_miss] = np.fromiter(
            (data[start:end] for start, end in pairwise(offsets)), object
        )
        new_entries = zip(words[is_cache_miss], packed_ids[is_cache_miss])
        cacheable = (
            entry for entry in new_entries if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._remembered.update(
            islice(cacheable, MAX_CACHED_WORDS - len(self._remembered))
        )
        return pa.array(packed_ids, pa.binary())
