"""Train a pair of zstandard dictionaries and compare how well they compress a text.

Running zstandard's own trainer on raw text classifies little better than chance. This approach
differs in two ways:

* Each word is encoded as an eight-byte hash before compression, so a harmless word gains nothing
  from sharing substrings with an insult.
* Toxic documents are mostly ordinary text, which would fill both dictionaries if words were chosen
  by frequency alone. Instead, each dictionary keeps the words that distinguish its class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from seriesflow.llm.batches import Words, sizes_to_offsets, concat_ranges

WINDOW_WORDS = 32
# zstandard leaves a window uncompressed unless the savings exceed the header overhead, which hides
# small gains. Padding the window with zeros always saves enough to cover that overhead.
PADDING_WORDS = 4
# Minimum frequency ratio and G-test statistic for a word to be distinctive of a class.
MIN_RATIO = 8
MIN_EVIDENCE = 16


def _document_frequencies(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and the number of texts that contain each."""
    return np.unique(
        np.concatenate([np.empty(0, np.uint64), *texts]), return_counts=True
    )


def _select_distinctive_words(
    target_freqs: tuple, other_freqs: tuple, max_words: int | None
) -> bytes:
    """Select the words of the target class that are much rarer in the other class.

    The most distinctive words come last, where references to them are cheapest to encode.
    """
    (words, target_counts), other_counts = target_freqs, np.zeros(len(target_freqs[0]))
    _, target_indices, other_indices = np.intersect1d(
        words, other_freqs[0], True, return_indices=True
    )
    other_counts[target_indices] = other_freqs[1][other_indices]
    prior = (target_counts.sum() + 1) / (target_counts.sum() + other_freqs[1].sum() + 2)
    totals = target_counts + other_counts
    g_statistic = 2 * target_counts * np.log(target_counts / (totals * prior))
    g_statistic += (
        2 * other_counts * np.log(np.maximum(other_counts, 1) / (totals * (1 - prior)))
    )
    is_distinctive = (g_statistic >= MIN_EVIDENCE) & (
        target_counts * (1 - prior) >= MIN_RATIO * other_counts * prior
    )
    top_words = words[is_distinctive][
        np.argsort(g_statistic[is_distinctive], kind="stable")
    ][::-1][:max_words][::-1]
    # Pad both ends because zstandard cannot match the first and last bytes of a dictionary.
    return np.pad(top_words, 1, constant_values=np.iinfo(np.uint64).max).tobytes()


def _compressed_sizes(windows: np.ndarray, dict_content: bytes) -> np.ndarray:
    # Scale the tables with the dictionary so that all of it can be matched.
    bits = max(17, len(dict_content).bit_length())
    table_sizes = {"window_log": bits, "hash_log": bits, "chain_log": bits - 1}
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, min_match=7, **table_sizes
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw zstandard dictionary contents for `toxic` and `ordinary` text."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        toxic: Sequence[np.ndarray],
        ordinary: Sequence[np.ndarray],
        max_words: int | None = None,
    ) -> CompressionDictionaries:
        """Train on the distinct word hashes of each text. Either class may be empty.

        Each dictionary keeps all distinctive words of its class, or the top `max_words` if given.
        """
        doc_freqs = _document_frequencies(toxic), _document_frequencies(ordinary)
        return cls(
            _select_distinctive_words(*doc_freqs, max_words),
            _select_distinctive_words(*reversed(doc_freqs), max_words),
        )

    def gains(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and each text's window offsets.

        The windows cover the whole text. An empty text has one window.
        """
        bounds = sizes_to_offsets(np.maximum(-(-words.counts // WINDOW_WORDS), 1))
        word_hashes = np.zeros(bounds[-1] * WINDOW_WORDS, np.uint64)
        word_hashes[concat_ranges(bounds[:-1] * WINDOW_WORDS, words.counts)] = (
            words.hashes()
        )
        windows = np.pad(
            word_hashes.reshape(-1, WINDOW_WORDS), ((0, 0), (0, PADDING_WORDS))
        )
        return (
            _compressed_sizes(windows, self.ordinary)
            - _compressed_sizes(windows, self.toxic),
            bounds,
        )
