"""Language-model scoring with stupid backoff (Brants et al., 2007), implemented as joins.

Each n-gram order has a hash-partitioned count table. The documents' exploded n-grams are joined to these tables, and
the words' log scores are summed per document. A task never holds more than one bucket of the model in memory.

    S(word | context) = count(context, word) / count(context)    if that n-gram was seen
                      = alpha * S(word | shorter context)        otherwise

With no context, the score is the word's relative frequency, and an unseen word gets a count of ``alpha``. The first
words of a document use whatever context is available.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from afterclick.llm.ngram_tables import (
    CountTable,
    ShardNgrams,
    NgramSpec,
    Shard,
    ShardedCorpus,
    ShardingConfig,
)
from afterclick.llm.runtime import Record, Scratch

_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backed_off long, log10_score double"
)


@dataclass(frozen=True)
class BackoffModel:
    """One n-gram count table per order, starting with unigrams, and the total word count."""

    tables: list[CountTable]
    n_words: int


def fit_backoff_model(
    corpus: DataFrame,
    *,
    order: int = 3,
    sharding: ShardingConfig = ShardingConfig(),
    work: Scratch | None = None,
) -> BackoffModel:
    """Count all n-grams in ``corpus`` up to ``order`` to build a model for scoring other documents."""
    with Scratch(corpus.sparkSession) as scratch:
        return _count(
            ShardedCorpus(corpus, scratch, sharding),
            order,
            1,
            work or Scratch(corpus.sparkSession),
        )


def backoff_scores(
    docs: DataFrame,
    model: BackoffModel | None = None,
    *,
    order: int = 3,
    alpha: float = 0.4,
    sharding: ShardingConfig = ShardingConfig(),
    work: Scratch | None = None,
) -> DataFrame:
    """Score each row's full ``text`` with ``model``, or with leave-one-out ``order``-gram counts if none is given.

    Leave-one-out scoring excludes a document's own n-grams, since it would otherwise never back off. Text is split on
    ASCII whitespace, and only A to Z are case-folded. The result has ``doc_id``, ``n_words``, ``n_unseen`` (unseen
    words), ``n_backed_off`` (words whose longest n-gram was unseen), the summed ``log10_score`` and ``perplexity``.

    Each input row produces one output row regardless of its id, and duplicate rows count as separate documents. A null
    or empty text has no words, a score of 0 and a null perplexity. If there are no other words to count, the corpus
    size is treated as one word. Other columns are ignored.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    work = work or Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        corpus = ShardedCorpus(docs, scratch, sharding)
        # A singleton n-gram occurs in no other document, so pruning it does not change any leave-one-out score.
        scoring_model = model or _count(corpus, order, 2, scratch)
        score_shard = partial(_sum_scores, scoring_model.n_words, alpha, model is None)
        scores_df = work.store(
            corpus.join(scoring_model.tables, score_shard, _SCORE_SUMS_SCHEMA)
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _count(
    corpus: ShardedCorpus, order: int, min_count: int, work: Scratch
) -> BackoffModel:
    if order < 1:
        raise ValueError("order must be positive")
    return BackoffModel(
        [corpus.count(NgramSpec(n), work, min_count) for n in range(1, order + 1)],
        corpus.n_words,
    )


def _sum_scores(
    n_counted: int,
    alpha: float,
    without_own: bool,
    shard: Shard,
    joined: Iterator[tuple[ShardNgrams, np.ndarray]],
) -> Iterator[Record]:
    """Update each word's score one n-gram order at a time, then sum the log scores per document.

    A word's context count is the previous word's n-gram count at the next lower order.
    """

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(shard.doc, values, len(shard.lengths))

    ctx_count = np.maximum(n_counted - shard.lengths * without_own, 1)[shard.doc]
    score = 1 / ctx_count
    seen_order = np.zeros(len(ctx_count), np.int16)
    max_order = np.zeros(len(ctx_count), np.int16)
    for order, (ngrams, counts) in enumerate(joined, start=1):
        count = np.zeros(len(score), np.int64)
        count[ngrams.places] = np.repeat(
            np.maximum(counts - ngrams.repeats * without_own, 0), ngrams.repeats
        )
        has_context = shard.offset >= order - 1
        is_seen = count > 0
        score = np.where(
            is_seen,
            count / np.maximum(ctx_count, 1),
            np.where(has_context, alpha * score, score),
        )
        seen_order = seen_order + is_seen
        max_order = max_order + has_context
        ctx_count = np.roll(count, 1)

    sums = map(sum_by_doc, (seen_order == 0, seen_order < max_order, np.log10(score)))
    for key, n_words, n_unseen, n_backed_off, log10_score in zip(
        shard.row_keys, shard.lengths, *sums
    ):
        yield {
            "doc_id": key["doc_id"],
            "n_words": int(n_words),
            "n_unseen": int(n_unseen),
            "n_backed_off": int(n_backed_off),
            "log10_score": float(log10_score),
        }
