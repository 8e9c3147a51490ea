from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from afterclick.llm.mixing import plan_mix
from afterclick.llm.queries import plan_production_mix
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    to_multiset,
    words_of,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["Z", "a", "hot", "é", "\uffff", "\U0001f600", None]


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    sources = rng.choices(SOURCES, [1, 8, 12, 3, 2, 6, 2], k=300)
    regular_rows = [
        (doc_id, random_text(rng, rng.randrange(80)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*regular_rows, *((*row, "hot") for row in edge_case_rows())]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_production_mix(documents(spark, rows, SCHEMA))


def reference_targets(sizes, weights):
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def test_source_word_counts_are_close_to_redistributed_targets(rows, mix):
    sizes = {
        source: sum(
            len(words_of(text)) for _, text, doc_source in rows if doc_source == source
        )
        for source in SOURCES
    }
    targets = reference_targets(sizes, dict(zip(SOURCES, [3, 1, 2] * 3)))
    planned_rows = mix.documents.collect()
    sampled_words = Counter()
    assert to_multiset([row[:3] for row in planned_rows]) == to_multiset(
        [(doc_id, doc_source, len(words_of(text))) for doc_id, text, doc_source in rows]
    )
    for row in planned_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 1 for source in SOURCES)


def test_mixed_documents_match_planned_word_counts(spark, rows, mix):
    docs_df = documents(spark, rows, SCHEMA)
    word_counts = Counter()
    mixed_df = mix.take(docs_df)
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(
        dict(mix.documents.groupBy("doc_id").sum("taken").collect())
    )


def test_shard_quotas_follow_sainte_lague_and_sampling_depends_only_on_seed(spark):
    source_weights = {"a": 53, "b": 24, "c": 23, "d": None}
    docs_df = documents(
        spark, [(doc_id, "w " * 7, "abcd"[doc_id % 4]) for doc_id in range(200)], SCHEMA
    )
    weight_col = create_map(
        *(lit(item) for pair in source_weights.items() for item in pair)
    )[col("source")]

    def build_plan(df, seed):
        return plan_mix(
            df, weight_col, budget_share=0.25, block_words=10, shard_blocks=7, seed=seed
        )

    quotients = sorted(
        (-Fraction(source_weights[source], 2 * n_allocated + 1), source)
        for source in "abc"
        for n_allocated in range(35)
    )
    expected = Counter(
        (block_index // 7, source)
        for block_index, (_, source) in enumerate(quotients[:35])
    )
    mix = build_plan(docs_df, 1)
    assert {(shard, source): n for shard, source, n in mix.quotas.collect()} == expected
    assert [expected[0, source] for source in "abc"] == [3, 2, 2]
    assert to_multiset(mix.pieces.groupBy("seat").sum("n_words")) == to_multiset(
        [(block_index, 10) for block_index in range(35)]
    )
    assert (
        to_multiset(build_plan(docs_df.repartition(5), 1).documents)
        == to_multiset(mix.documents)
        != to_multiset(build_plan(docs_df, 2).documents)
    )


@pytest.mark.parametrize(
    ("weight", "budget_share", "target"), [(100, 1.5, 600), (1, 1.0, 450)]
)
def test_small_sources_meet_targets_when_source_sizes_are_skewed(
    spark, weight, budget_share, target
):
    rows = [
        (doc_id, "w " * 100, f"tiny{doc_id // 3}" if doc_id < 30 else "large")
        for doc_id in range(450)
    ]
    weight_col = when(col("source") == "large", 90).otherwise(weight)
    mix = plan_mix(
        documents(spark, rows, SCHEMA),
        weight_col,
        budget_share=budget_share,
        max_epochs=2,
        block_words=2048,
    )
    sampled_words = dict(mix.documents.groupBy("source").sum("taken").collect())
    n_full_blocks = round((45_000 * budget_share - 10 * target) / 2048)
    assert sampled_words == {"large": n_full_blocks * 2048} | {
        f"tiny{i}": target for i in range(10)
    }
    assert to_multiset(mix.pieces.groupBy("seat").sum("n_words")) == to_multiset(
        list(enumerate([2048] * n_full_blocks + [target] * 10))
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows, SCHEMA)
    mix = plan_production_mix(docs_df)
    assert [row.taken for row in mix.documents.collect()] == [0] * len(
        rows
    ) and mix.take(docs_df).isEmpty()
