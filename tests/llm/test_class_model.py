"""ClassModel matches a pure Python reference, and its word classes generalize to unseen text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from seriesflow.llm import bigram_blocks
from seriesflow.llm.class_model import ClassModel
from seriesflow.llm.exchange import find_best_classes, log_likelihood
from seriesflow.llm.queries import language_model_scores
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_corpus_df, read_rows, words_of

END_TOKEN = ""
WORD_CLASSES = [
    [f"{kind}{n}" for n in range(12)] for kind in ("article", "noun", "verb")
]


def generate_sentences(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(words) for words in WORD_CLASSES * 6)
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def training():
    return [
        *generate_sentences(0, 200),
        "article1 rare1 verb1 verb1",
        None,
        "É " + "long" * 30,
    ]


@pytest.fixture(scope="module", params=[37, 10])
def model(spark, training, request):
    docs = make_corpus_df(spark, "documents", enumerate(training))
    return ClassModel.fit(docs, n_classes=6, n_broadcast_words=request.param)


def test_counts_and_base_scores_match_python_reference(spark, corpus):
    docs = [
        (
            n,
            n is not None and zlib.crc32(b"%d" % n) % 7 == 2,
            [*words_of(text), END_TOKEN],
        )
        for n, text, _ in read_rows(corpus, "documents")
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def expected_row(doc_id, held_out, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )

    rows = language_model_scores(spark, corpus).collect()
    assert_rows_equal([row[:6] for row in rows], [expected_row(*doc) for doc in docs])
    assert all(-math.inf < row.score < 0 for row in rows)
    if len(held_out_rows := [row for row in rows if row.held_out]) > 100:
        assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
            held_out_rows
        )


def test_scores_match_python_reference(spark, model, training):
    texts = [*generate_sentences(1, 5), None, "unseen rare1 rare1 É", "long" * 30]
    words = sorted({word for text in training + texts for word in words_of(text)})
    classes = {END_TOKEN: 0, **dict(zip(words, model.classes_of(words)))}
    sequences = [[END_TOKEN, *words_of(text), END_TOKEN] for text in training]
    class_bigrams = Counter(
        (classes[a], classes[b]) for seq in sequences for a, b in pairwise(seq)
    )
    counts = Counter(word for seq in sequences for word in seq[1:])

    def bigram_prob(prev_word, word):
        context_count = sum(
            n for (first, _), n in class_bigrams.items() if first == classes[prev_word]
        )
        transition_prob = (class_bigrams[classes[prev_word], classes[word]] + 1) / (
            context_count + 6
        )
        class_total = (
            sum(n + 1 for other, n in counts.items() if classes[other] == classes[word])
            + 1
        )
        return transition_prob * (
            1 if word == END_TOKEN else (counts[word] + 1) / class_total
        )

    expected_scores = [
        sum(
            math.log10(bigram_prob(*pair))
            for pair in pairwise([END_TOKEN, *words_of(text), END_TOKEN])
        )
        for text in texts
    ]
    actual = model.score(make_corpus_df(spark, "documents", enumerate(texts)))
    assert_rows_equal(actual.select("doc_id", "score"), enumerate(expected_scores))


def test_parts_of_speech_get_disjoint_classes(spark, model):
    articles, nouns, verbs = (set(model.classes_of(words)) for words in WORD_CLASSES)
    assert not (articles & nouns or nouns & verbs or verbs & articles)
    (text,) = generate_sentences(2, 1)
    docs = make_corpus_df(
        spark, "documents", [(0, text), (1, " ".join(reversed(text.split())))]
    )
    original_row, reversed_row = model.score(docs).orderBy("doc_id").collect()
    assert 10 * original_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize(
    ("n_words", "n_classes", "density"), [(15, 5, 1), (60, 7, 0.2)]
)
def test_each_word_moves_to_maximum_likelihood_class(n_words, n_classes, density):
    rng = np.random.default_rng(0)
    shape = (n_words, n_words)
    bigrams = rng.integers(0, 9, shape) ** 2 * (rng.random(shape) < density)
    classes = np.append(0, rng.integers(1, n_classes, n_words - 1))

    def class_bigrams_after_move(word, target):
        membership = np.eye(n_classes)[
            np.where(np.arange(n_words) == word, target, classes)
        ]
        return membership.T @ bigrams @ membership

    def best_class(word):
        return max(
            range(1, n_classes),
            key=lambda target: log_likelihood(class_bigrams_after_move(word, target)),
        )

    contexts = np.stack([bigrams, bigrams.T], axis=1) @ np.eye(n_classes)[classes]
    new_classes = find_best_classes(
        class_bigrams_after_move(0, 0), classes, contexts, bigrams.diagonal()
    )
    assert new_classes.tolist() == [0, *map(best_class, range(1, n_words))]


def test_scores_are_independent_of_block_count_and_broadcast_limits(spark, sample_dir):
    docs = make_corpus_df(spark, "documents", read_rows(sample_dir, "documents")[:60])

    def fit_and_score(config):
        return sorted(
            ClassModel.fit(docs, 12, tolerance=0.05, **config).score(docs).collect()
        )

    configs = [
        {"n_blocks": 128},
        {"n_blocks": 129, "n_broadcast_words": 50},
        {"n_blocks": 1_000},
        {"n_blocks": 5, "n_broadcast_units": 700},
    ]
    baseline, *others = map(fit_and_score, configs)
    assert all(other == baseline for other in others)


@pytest.mark.parametrize("options", [{}, {"n_broadcast_words": 100}])
def test_words_are_clustered_by_context_regardless_of_frequency_rank(spark, options):
    nouns, verbs = ([f"{kind}{n}xx" for n in range(5_000)] for kind in ("noun", "verb"))
    texts = [f"the {noun} is" for noun in nouns] + [f"we {verb} it" for verb in verbs]
    model = ClassModel.fit(
        make_corpus_df(spark, "documents", enumerate(texts * 3)), **options
    )
    assert not set(model.classes_of(nouns[::20])) & set(model.classes_of(verbs[::20]))


@pytest.mark.parametrize("n_blocks", [2, 40])
def test_multi_stage_shuffle_preserves_bigram_counts(spark, monkeypatch, n_blocks):
    monkeypatch.setattr(bigram_blocks, "BLOCK_TOKENS", 50)
    monkeypatch.setattr(bigram_blocks, "FAN_OUT", 4)
    sequences = np.random.default_rng(2).integers(0, 90, (20, 400))
    layout = bigram_blocks.BlockLayout.plan(90, sequences.size, n_blocks)
    partial_counts = pa.Table.from_batches(
        bigram_blocks.count_bigrams(seq, layout.steps[0]) for seq in sequences
    )
    assert len(partial_counts) <= 4 * len(sequences)

    blocks = bigram_blocks.aggregate_blocks(
        spark.createDataFrame(partial_counts), layout
    ).toArrow()
    assert sorted(blocks["block"].to_pylist()) == list(range(layout.n_blocks))
    for side, side_sequences in ("after", sequences), ("before", sequences[:, ::-1]):
        actual = {
            (layout.units_of(block.as_py())[key >> 32], key & 0xFFFFFFFF): n
            for block, compressed in zip(blocks["block"], blocks[side])
            for key, n in zip(*bigram_blocks.decompress_counts(compressed))
        }
        assert actual == Counter(
            pair for seq in side_sequences for pair in pairwise(seq)
        )
