from random import Random

import pytest

from afterclick.llm.decontamination import mark_contamination, text_without_spans
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    to_multiset,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text, items, window):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = words_of(item_text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, matched_item_ids - {None}))),
    )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 700, "shard_bytes": 2000}])
def test_contamination_matches_brute_force_across_block_and_shard_sizes(spark, sizes):
    rng = Random(5)
    items = [
        (item_id, random_text(rng, rng.randrange(1, 25), 12)) for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (None, "ONE"),
        (2, "b"),
        (32, "not in any text"),
        items[3],
        (33, items[4][1]),
    ]
    rows = [
        (doc_id, random_text(rng, 40, 12) + (rng.choice(items)[1] or "")[7:])
        for doc_id in range(60)
    ] + edge_case_rows()
    marked_df = mark_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), window=4, **sizes
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert to_multiset(
        marked_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')")
    ) == to_multiset(expected)


def test_overlapping_matches_merge_into_spans_within_document_boundaries(spark):
    rows = [
        (1, "\U0001f600 A, b-c d! é a b"),
        (2, "c d keep"),
        (3, "a"),
        (4, "b"),
        (5, None),
    ]
    marked_df = mark_contamination(
        documents(spark, rows).coalesce(1),
        documents(spark, [(7, "a b c d")], ITEMS_SCHEMA),
        window=2,
    )
    result = marked_df.orderBy("doc_id").select("spans", text_without_spans()).collect()
    assert [([tuple(span) for span in spans], text) for spans, text in result] == [
        ([(1, 4, 2, 10), (6, 2, 14, 17)], "\U0001f600 ! é "),
        ([(0, 2, 0, 3)], " keep"),
        ([], "a"),
        ([], "b"),
        ([], None),
    ]


def test_handles_empty_inputs(spark):
    assert mark_contamination(
        documents(spark, []), documents(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    for text, items in [("a", []), (None, [(1, "a")])]:
        assert (
            mark_contamination(
                documents(spark, [(1, text)]), documents(spark, items, ITEMS_SCHEMA)
            )
            .first()
            .n_hit
            == 0
        )
