import math
from collections import Counter
from random import Random

import pytest

from afterclick.llm.backoff import backoff_scores, fit_backoff_model
from afterclick.llm.ngram_tables import ShardingConfig
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    to_multiset,
    words_of,
)

# Small enough to force multiple shards and multiple shuffles with only a few documents.
MULTI_HOP_SHARDING = ShardingConfig(shard_bytes=1500, fan_out=3)


def count_ngrams(text):
    words = words_of(text)
    ngram_counts = Counter(
        tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    )
    return ngram_counts + Counter({(): len(words)})


def reference_score(text, counts):
    def score_ngram(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (
            score_ngram(ngram[1:]) if len(ngram) > 1 else 1 / max(counts[()], 1)
        )

    words = words_of(text)
    ngrams = [tuple(words[max(0, i - 2) : i + 1]) for i in range(len(words))]
    n_oov = sum(not counts[ngram[-1:]] for ngram in ngrams)
    n_backoffs = sum(not counts[ngram] for ngram in ngrams)
    return (
        len(words),
        n_oov,
        n_backoffs,
        round(math.fsum(math.log10(score_ngram(ngram)) for ngram in ngrams), 4),
    )


def collect_rounded_scores(scores_df):
    return to_multiset(
        [(*row[:4], round(row.log10_score, 4)) for row in scores_df.collect()]
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    return [
        *((doc_id, random_text(rng, rng.randrange(60), 15)) for doc_id in range(80)),
        *edge_case_rows(),
    ]


def test_leave_one_out_scores_match_reference(spark, rows):
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(count_ngrams(text))

    def get_leave_one_out_counts(text):
        return Counter(
            {
                ngram: corpus_counts[ngram] - count
                for ngram, count in count_ngrams(text).items()
            }
        )

    expected = [
        (doc_id, *reference_score(text, get_leave_one_out_counts(text)))
        for doc_id, text in rows
    ]
    assert collect_rounded_scores(
        backoff_scores(documents(spark, rows), sharding=MULTI_HOP_SHARDING)
    ) == to_multiset(expected)


def test_model_fitted_on_subset_scores_full_corpus(spark, rows):
    sharding = ShardingConfig(shard_bytes=1500)
    model = fit_backoff_model(documents(spark, rows[:12]), sharding=sharding)
    counts = sum((count_ngrams(text) for _, text in rows[:12]), Counter())
    expected = [(doc_id, *reference_score(text, counts)) for doc_id, text in rows]
    assert collect_rounded_scores(
        backoff_scores(documents(spark, rows), model, sharding=sharding)
    ) == to_multiset(expected)


def test_perplexity_matches_hand_computed_example(spark):
    scores_df = backoff_scores(
        documents(spark, [(1, "a b z"), (2, "a b a c"), (3, None)]), order=2
    )
    first_row, _, null_text_row = scores_df.orderBy("doc_id").collect()
    likelihood = 2 / 4 * 1 / 2 * (0.4 * 0.4 / 4)
    assert first_row.perplexity == pytest.approx(likelihood ** (-1 / 3))
    assert tuple(null_text_row) == (3, 0, 0, 0, 0.0, None)


def test_empty_input_returns_no_scores(spark):
    assert backoff_scores(documents(spark, []), order=1).isEmpty()
