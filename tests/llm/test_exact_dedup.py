from hashlib import sha256
from random import Random

import pytest

from afterclick.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import documents, edge_case_rows, to_multiset


def digest(text):
    return sha256((text or "").encode()).hexdigest()


def reference_hash_buckets(keys, key_bits, capacity):
    """Return the buckets of a standard extendible hash table as (local depth, lower bound) pairs."""
    buckets = {(0, 0): []}
    for key in keys:
        pending_keys = [key]
        while pending_keys:
            key = pending_keys.pop()
            depth, lower_bound = target_bucket = next(
                bucket
                for bucket in buckets
                if bucket[1] <= key < bucket[1] + (1 << key_bits - bucket[0])
            )
            buckets[target_bucket].append(key)
            if len(buckets[target_bucket]) > capacity:
                pending_keys += buckets.pop(target_bucket)
                buckets |= {
                    (depth + 1, lower_bound): [],
                    (depth + 1, lower_bound + (1 << key_bits - depth - 1)): [],
                }
    return set(buckets)


@pytest.mark.parametrize("key_bits", [60, 5])
def test_groups_exact_duplicates_despite_hash_collisions(spark, key_bits):
    rng = Random(8)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {rng.randrange(200)}")
        for doc_id in range(600)
    ]
    rows += edge_case_rows()
    result = find_exact_duplicates(
        documents(spark, rows), bucket_keys=8, key_bits=key_bits
    )

    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest(text)))
    assert to_multiset(result.documents) == to_multiset(expected)

    index = result.index
    keys = {int(digest(text), 16) >> 256 - key_bits for _, text in rows}
    directory = index.directory.collect()
    assert sorted(row.slot for row in directory) == list(range(2**index.global_depth))
    assert {
        (row.local_depth, row.bucket) for row in directory
    } == reference_hash_buckets(keys, key_bits, 8)
    assert index.entries.filter("link > 0").isEmpty() == (key_bits == 60)


def test_empty_input_creates_one_empty_bucket(spark):
    result = find_exact_duplicates(documents(spark, []))
    assert result.documents.isEmpty() and result.index.directory.count() == 1
