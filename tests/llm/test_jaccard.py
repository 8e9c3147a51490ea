from itertools import combinations
from random import Random

import pytest

from afterclick.llm import link_counts
from afterclick.llm.jaccard import keep_first_per_group, find_near_duplicate_groups
from afterclick.llm.ngram_tables import ShardingConfig
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    to_multiset,
    words_of,
)


def make_shingles(words, length):
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold_percent):
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= threshold_percent * (
        len(left) + len(right) - intersection_size
    )


def reference_groups(rows, shingle_words, threshold_percent):
    shingle_sets = [make_shingles(words_of(text), shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], threshold_percent
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    group_doc_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, group_doc_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate clusters of incrementally edited texts, texts with a shared prefix, and pairs at the Jaccard threshold."""
    rng, texts = Random(10), []
    for length in (3, 12, 50, 70, 120):
        variants = [words_of(random_text(rng, length, 400))]
        for _ in range(45):
            words = rng.choice(variants)
            position = rng.randrange(length)
            variants.append(
                words[:position]
                + words_of(random_text(rng, rng.randrange(3), 400))
                + words[position + 1 :]
            )
        texts += map(" ".join, variants)
    shared_prefix = random_text(rng, 80, 400)
    texts += [
        shared_prefix + random_text(rng, rng.randrange(25), 400) for _ in range(40)
    ]
    texts += [
        " ".join(f"{stem}{i}" for i in range(length))
        for stem, length in zip("ppqq", (20, 24, 19, 23))
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (None, texts[0])]


@pytest.mark.parametrize(
    ("shingle_words", "percent", "sizes"),
    [
        (5, 80, {}),
        (5, 80, {"block_bytes": 8000, "sharding": ShardingConfig(20_000, fan_out=3)}),
        (2, 93, {"block_bytes": 1000}),
    ],
)
def test_groups_match_brute_force_across_block_sizes(
    spark, rows, shingle_words, percent, sizes
):
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=shingle_words, percent=percent, **sizes
    )
    expected = reference_groups(rows, shingle_words, percent)
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_bytes", [4 << 20, 12_000])
def test_link_counts_match_brute_force_across_blocks_and_batches(
    spark, monkeypatch, rows, block_bytes
):
    monkeypatch.setattr(link_counts, "VISITORS_PER_TURN", 4)
    shingle_sets = [make_shingles(words_of(text), 5) for _, text in rows]
    counts = [
        sum(
            meets_jaccard_threshold(shingles, other, 80)
            for other in shingle_sets
            if other is not shingles
        )
        for shingles in shingle_sets
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), count_links=True, block_bytes=block_bytes
    )
    expected = [
        (*row, count) for row, count in zip(reference_groups(rows, 5, 80), counts)
    ]
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id", "n_links")
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [(1, "a b"), (1, "other"), (3, None), (4, ""), (None, "alone")]
    docs_df = documents(spark, [*expected, (1, "a b"), (2, "A  B"), (None, "a\nb")])
    deduplicated_df = keep_first_per_group(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == to_multiset(expected)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    assert find_near_duplicate_groups(
        documents(spark, []), count_links=count_links
    ).isEmpty()
