"""Toxicity scoring with two class-conditional Kneser-Ney models, one for toxic text and one for non-toxic text.

A text's score increases with its mean per-word log-likelihood ratio under the two models. Each is an interpolated
Kneser-Ney bigram model that backs off to its class's continuation counts, and then to continuation counts pooled over
both classes. A bigram unseen in one class therefore gets a low but non-zero probability.

The models predict *symbols* rather than words. Each word maps to its longest discriminative stem, so rare inflections
share their stem's counts. All other words map to a single unknown symbol, within which they are equally likely in both
classes and cancel out of the ratio. Otherwise scores would be dominated by language and topic, which bias every word
slightly, rather than by the few words that make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    substring,
    xxhash64,
    zeroifnull,
)

from afterclick.llm.arrays import run_start_mask
from afterclick.llm.relational import text_or_empty
from afterclick.llm.runtime import Record, Scratch, with_shard_columns, text_shards
from afterclick.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Used for words with no matching stem and for the start of a text. A stem's symbol is its index plus one.
_UNKNOWN_SYMBOL = 0
# A stem is either a word prefix of one of these lengths, or the whole word followed by the end-of-word marker.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 10)
_WORD_END = " "
# Kept small because nothing in this module benefits from larger shards.
_SHARD_BYTES = 2 << 20
# Keeps the calibration coefficients finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    - ``max_texts`` caps the number of labelled documents, which are sampled by a hash of their ids.
    - A stem gets its own symbol if its rate in one class is at least ``min_ratio`` times its rate in the other, with a
      G statistic of at least ``min_evidence``. All qualifying stems are kept.
    - ``discount`` is the Kneser-Ney absolute discount, subtracted from each count and passed to the lower-order model.
    """

    max_texts: int = 20_000
    min_ratio: float = 10.0
    min_evidence: float = 20.0
    discount: float = 0.75


class KneserNey:
    """Per-class Kneser-Ney bigram models. Storage is sparse, so size grows with the number of observed bigrams.

    ``bigram_keys`` are distinct, sorted and encoded as ``previous * n_symbols + symbol``. ``counts`` has one row per
    class and one column per key.
    """

    def __init__(
        self,
        bigram_keys: np.ndarray,
        counts: np.ndarray,
        n_symbols: int,
        discount: float,
    ) -> None:
        def sum_by(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(keys, row, n_symbols) for row in values])

        def interpolate(
            observed: np.ndarray, lower_order: np.ndarray | float
        ) -> np.ndarray:
            discounted = np.maximum(observed - discount, 0) / np.maximum(
                observed.sum(axis=-1, keepdims=True), 1
            )
            return (
                discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order
            )

        previous, symbols = np.divmod(bigram_keys, n_symbols)
        pooled = interpolate(
            sum_by(symbols, counts.any(axis=0, keepdims=True)), 1 / n_symbols
        )
        discounted = (
            np.maximum(counts - discount, 0)
            / np.maximum(sum_by(previous, counts), 1)[:, previous]
        )
        self._n_symbols = n_symbols
        self._continuations = interpolate(sum_by(symbols, counts > 0), pooled)
        self._backoffs = 1 - sum_by(previous, discounted)
        # Append a sentinel key larger than any bigram, so that searchsorted always returns a valid index.
        self._pairs = np.append(bigram_keys, n_symbols**2)
        self._shares = np.pad(discounted, [(0, 0), (0, 1)])

    def chances(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return P(symbol | class, previous symbol), with one row per class."""
        bigram_keys = previous.astype(np.int64) * self._n_symbols + symbols
        indices = np.searchsorted(self._pairs, bigram_keys)
        discounted = self._shares.take(indices, axis=1) * (
            self._pairs[indices] == bigram_keys
        )
        return discounted + self._backoffs.take(
            previous, axis=1
        ) * self._continuations.take(symbols, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected stems, the per-class bigram models, and the calibration from log-likelihood ratio to log-odds."""

    stems: list[str]
    bigrams: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def mean_log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio, toxic over non-toxic, or 0 if it has no words."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        symbols = _words_to_symbols(pc.utf8_lower(words.vocabulary), self.stems)[
            words.ids
        ]
        text_indices = np.repeat(np.arange(len(texts)), words.lengths)
        p_non_toxic, p_toxic = self.bigrams.chances(
            _lag_values(symbols, words, _UNKNOWN_SYMBOL), symbols
        )
        return np.bincount(
            text_indices, np.log(p_toxic / p_non_toxic), len(texts)
        ) / np.maximum(words.lengths, 1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit both class models on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels with a null id or any other value are ignored. A document with multiple labels is toxic if any of them is 1.
    Word bigrams are deduplicated within each class, so duplicates and boilerplate do not inflate the counts. If nothing
    discriminates between the classes, every text scores roughly the fraction of toxic labels. With no labels, every
    text scores below 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_texts
    )
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = scratch.store(
            texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        bigrams = scratch.store(
            sample.mapInArrow(
                _word_pairs, "toxic int, previous string, word string"
            ).distinct()
        )
        stems = _select_discriminative_stems(bigrams, config)
        model = ToxicityModel(
            stems,
            KneserNey(
                *_count_symbol_pairs(bigrams, stems), len(stems) + 1, config.discount
            ),
        )
        scored = score_toxicity(sample, model).select("log_ratio", "toxic").toArrow()
    slope, intercept = _calibrate(
        scored["log_ratio"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the columns ``log_ratio`` and ``score``, the estimated probability that ``text`` is toxic.

    Needs no shuffle and reads only the text, so every row is kept and identical texts get identical scores. A null or
    empty text has a log ratio of 0 and scores the same as a text that favours neither class.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_shard(shard: pa.RecordBatch) -> Record:
        ratio = broadcast_model.value.mean_log_ratio(shard["text"])
        return {
            "log_ratio": ratio,
            "score": _logistic(
                broadcast_model.value.slope * ratio + broadcast_model.value.intercept
            ),
        }

    return with_shard_columns(
        docs, score_shard, "log_ratio double, score double", _SHARD_BYTES
    )


def kneser_ney_probabilities(counts: np.ndarray, discount: float) -> np.ndarray:
    """Return P(symbol | class, previous symbol) from dense counts indexed by (class, previous symbol, symbol)."""
    is_observed = counts.any(axis=0)
    model = KneserNey(
        np.flatnonzero(is_observed), counts[:, is_observed], len(is_observed), discount
    )
    return model.chances(*np.indices(is_observed.shape))


def _lag_values(
    values: np.ndarray, words: TokenizedTexts, start_value: int
) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[words.offsets[:-1][words.lengths > 0]] = start_value
    return previous


def _words_to_symbols(words: pa.Array, stems: list[str]) -> np.ndarray:
    lookup = pa.array(stems, pa.string())
    suffixed = pc.binary_join_element_wise(words.cast(pa.string()), "", _WORD_END)
    longest_first = [
        suffixed,
        *(
            pc.utf8_slice_codeunits(suffixed, 0, length)
            for length in reversed(_STEM_LENGTHS)
        ),
    ]
    return (
        pc.coalesce(*(pc.index_in(stem, lookup) for stem in longest_first))
        .fill_null(-1)
        .to_numpy()
        + 1
    )


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's distinct word bigrams per class. A text's first word has the empty string as ``previous``."""
    for shard in text_shards(batches, _SHARD_BYTES):
        words = TokenizedTexts(shard["text"], NOT_ALPHANUMERIC)
        vocab = pa.concat_arrays(
            [pc.utf8_lower(words.vocabulary).cast(pa.string()), pa.array([""])]
        )
        labels = np.repeat(shard["toxic"].to_numpy(), words.lengths)
        shape = (2, len(vocab), len(vocab))
        previous = _lag_values(words.ids, words, len(vocab) - 1)
        keys = np.sort(np.ravel_multi_index((labels, previous, words.ids), shape))
        labels, previous, current = np.unravel_index(keys[run_start_mask(keys)], shape)
        columns = {
            "toxic": labels.astype(np.int32),
            "previous": vocab.take(previous),
            "word": vocab.take(current),
        }
        yield from pa.table(columns).to_batches(max_chunksize=100_000)


def _select_discriminative_stems(
    bigrams: DataFrame, config: TrainingConfig
) -> list[str]:
    """Select the stems that get their own symbol, based on per-class continuation counts (distinct preceding words)."""
    n_toxic, n_non_toxic = bigrams.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    if not n_toxic or not n_non_toxic:
        return []
    by_word = bigrams.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("ordinary")
    )
    suffixed = concat("word", lit(_WORD_END))
    stems = array_distinct(
        array(suffixed, *(substring(suffixed, 1, length) for length in _STEM_LENGTHS))
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    by_stem = by_word.withColumn("stem", explode(stems)).groupBy("stem").agg(*sums)

    def g_test_term(col_name: str, class_total: int) -> Column:
        expected = (col("toxic") + col("ordinary")) * (
            class_total / (n_toxic + n_non_toxic)
        )
        return 2 * col(col_name) * zeroifnull(log(col(col_name) / expected))

    rates = col("toxic") / n_toxic, col("ordinary") / n_non_toxic
    g_stat = g_test_term("toxic", n_toxic) + g_test_term("ordinary", n_non_toxic)
    meets_min_ratio = greatest(*rates) >= config.min_ratio * least(*rates)
    selected = by_stem.filter(
        meets_min_ratio & (g_stat >= config.min_evidence)
    ).orderBy(g_stat.desc(), "stem")
    return [row["stem"] for row in selected.collect()]


def _count_symbol_pairs(
    bigrams: DataFrame, stems: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed symbol bigram keys and their per-class counts, in the format ``KneserNey`` expects."""
    shape = (2, len(stems) + 1, len(stems) + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = (
                batch["toxic"].to_numpy(),
                _words_to_symbols(batch["previous"], stems),
                _words_to_symbols(batch["word"], stems),
            )
            cell, n = np.unique(
                np.ravel_multi_index(indices, shape), return_counts=True
            )
            yield pa.record_batch({"cell": cell, "n": n})

    cells = (
        bigrams.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    labels, bigram_keys = np.divmod(cells["cell"].to_numpy(), shape[1] * shape[2])
    distinct_keys, key_indices = np.unique(bigram_keys, return_inverse=True)
    counts = np.zeros((2, len(distinct_keys)))
    counts[labels, key_indices] = cells["n"].to_numpy()
    return distinct_keys, counts


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the log ratios with damped Newton steps, and return its slope and intercept.

    One pseudo-observation with log ratio 0 and label 0.25 acts as a prior when there are few or no labels.
    """
    order = np.lexsort([labels, ratios])
    ratios, labels = np.append(ratios[order], 0), np.append(labels[order], 0.25)
    scale = np.abs(ratios).mean() + 1e-6
    inputs = np.stack([ratios / scale, np.ones(len(ratios))])
    penalty = np.diag([_RIDGE_PENALTY, 0])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, coefs @ inputs) - labels * (coefs @ inputs)
        ).sum() + coefs @ penalty @ coefs / 2

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(coefs @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + penalty + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (probs - labels) + penalty @ coefs)
        coefs = min(
            (coefs - step_size * step for step_size in (1, 0.5, 0.1, 0.01, 0)), key=loss
        )
    return float(coefs[0] / scale), float(coefs[1])
