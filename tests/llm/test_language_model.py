import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from lumbung.llm.language_model import InterpolationConfig, score_documents
from lumbung.llm.queries import lm_scores
from tests.llm.samples import edge_case_rows, random_text


def iter_ngrams(text, order):
    tokens = ["start"] * order + (text or "").encode().lower().split() + ["end"]
    for end in range(order + 1, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, order + 1)]


class ReferenceNgramModel:
    """Reference interpolated n-gram model, evaluated one token at a time."""

    def __init__(self, texts, order):
        ngrams = [
            ngram
            for text in texts
            for event in iter_ngrams(text, order)
            for ngram in event
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.slots = 1 + sum(len(ngram) == 1 for ngram in self.ngrams)

    def shares(self, event, weights, vocab_size):
        """Return the context-count buckets and the probability terms (uniform, then per order)."""
        buckets, terms = [], [1 / vocab_size]
        for n, ngram in enumerate(event):
            context_count = self.contexts[ngram[:-1]]
            buckets.append(context_count.bit_length())
            weight = weights[n, buckets[-1]]
            terms = [term * (1 - weight) for term in terms]
            terms.append(weight * self.ngrams[ngram] / max(context_count, 1))
        return buckets, terms


def markov_text(seed, num_words=200):
    """Generate text in which each word is mostly determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(num_words):
        likely_id = (3 * word_ids[-1] + 7 * word_ids[-2] + 1) % 23
        word_ids.append(likely_id if rng.random() < 0.8 else rng.randrange(23))
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3])
def test_weights_and_scores_match_reference_model(documents, order):
    rows = [(n, markov_text(n, 60)) for n in range(40)] + edge_case_rows(
        long_words=3_000
    )
    config = InterpolationConfig(
        order, 30, 3, -np.inf, block_bytes=2_000, shard_tokens=900, passes=2
    )
    scores, learned_weights = score_documents(
        documents(rows), col("doc_id") > 9, config, keep=["text"]
    )

    train_texts = [row[1] or "" for row in rows if (row[0] or 0) > 9]
    hashes = np.array([xxh64_intdigest(t.encode(), 42) for t in train_texts], np.uint64)
    tuning_mask = hashes.view(np.int64) % 100 < 30
    full_model = ReferenceNgramModel(train_texts, order)
    fit_model = ReferenceNgramModel(
        [t for t, d in zip(train_texts, tuning_mask) if not d], order
    )
    tuning_events = [
        event
        for t, d in zip(train_texts, tuning_mask)
        if d
        for event in iter_ngrams(t, order)
    ]
    weights = np.full((order, 64), 0.5) * (np.arange(64) > 0)
    for _ in range(3):
        emit_counts, visit_counts = np.zeros((2, order, 64))
        for event in tuning_events:
            buckets, terms = fit_model.shares(event, weights, full_model.slots)
            for n, bucket in enumerate(buckets):
                emit_counts[n, bucket] += terms[n + 1] / sum(terms)
                visit_counts[n, bucket] += sum(terms[: n + 2]) / sum(terms)
        weights = (emit_counts + 0.5) / (visit_counts + 1) * (np.arange(64) > 0)
    assert tuning_events and learned_weights == pytest.approx(weights)

    scores = scores.collect()
    assert Counter(row.text for row in scores) == Counter(row[1] for row in rows)
    for row in scores:
        token_terms = (
            full_model.shares(event, weights, full_model.slots)[1]
            for event in iter_ngrams(row.text, order)
        )
        assert row.score == pytest.approx(
            sum(log10(sum(terms)) for terms in token_terms)
        )


def test_sample_counts_and_held_out_gain(spark, sample_data, sample_rows):
    texts = dict(sample_rows())
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    unigram_model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 1
    )
    total = unigram_model.contexts[()]
    scores = lm_scores(spark, sample_data()).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for row in scores:
        token_counts = [
            unigram_model.ngrams[word] for (word,) in iter_ngrams(texts[row.doc_id], 1)
        ]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        base_score = sum(
            log10((count + 1) / (total + unigram_model.slots)) for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_in_domain_text_outscores_shuffled_and_random_text(documents):
    shuffled = markov_text(1_000).split()
    random.Random(0).shuffle(shuffled)
    rows = [
        (-1, markov_text(1_000)),
        (-2, " ".join(shuffled)),
        (-3, random_text(1, len(shuffled))),
    ]
    rows += [(n, markov_text(n)) for n in range(100)]
    scores, weights = score_documents(documents(rows), col("doc_id") >= 0)
    score_by_id = dict(scores.select("doc_id", "score").collect())
    assert score_by_id[-1] > max(score_by_id[-2], score_by_id[-3]) / 2
    assert weights[2, 5] > 0.6


def test_empty_training_set_gives_zero_scores(documents):
    scores = score_documents(documents([(1, "a b")]), lit(False)).scores
    assert scores.collect() == [(1, 3, 0, 0, 0.0, 0.0)]
