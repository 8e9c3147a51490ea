"""Tests for task-local arrays and indexes against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from afterclick.llm.arrays import lengths_to_offsets, pack, stable_argsort, unpack
from afterclick.llm.count_tree import CountTree
from afterclick.llm.fm_index import PADDING, FmIndex
from afterclick.llm.runtime import text_shards
from afterclick.llm.wavelet import WaveletMatrix
from afterclick.llm.words import WHITE_SPACE, TokenizedTexts
from tests.llm.corpora import words_of

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
keys = st.lists(
    st.integers(0, 5) | st.integers(0, 2**63 - 1) | st.integers(2**62, 2**62 + 3),
    max_size=60,
)
texts = st.lists(st.none() | st.text("aB é\n\t\x00\U0001f600", max_size=30), max_size=8)


@hypothesis_settings
@given(keys)
def test_stable_argsort_matches_python_sort(values):
    assert stable_argsort(np.array(values, np.int64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@hypothesis_settings
@given(keys)
def test_pack_unpack_round_trip(values):
    columns = [values, sorted(values), [7] * len(values)]
    assert [
        column.tolist()
        for column in unpack(pack(*(np.array(col, np.int64) for col in columns)))
    ] == columns


@hypothesis_settings
@given(texts)
def test_tokenization_matches_regex_and_sharding_preserves_rows(values):
    column = pa.array(["skipped", *values], pa.string())[1:]
    words = TokenizedTexts(column, WHITE_SPACE)
    decoded = words.vocabulary.take(words.ids).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, values))
    shards = text_shards([pa.record_batch({"text": column})] * 2, 150)
    assert [
        text for shard in shards for text in shard["text"].to_pylist()
    ] == values * 2


@hypothesis_settings
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=200),
    st.integers(1, 3),
)
def test_wavelet_matrix_access_rank_and_select(values, repeats):
    symbols = np.array(values * repeats)
    matrix = WaveletMatrix.of(symbols)
    indices = np.arange(len(symbols))
    assert (
        matrix.decode().tolist() == matrix.access(indices).tolist() == symbols.tolist()
    )
    for symbol in (values[0], 2, 1 << 20):
        positions = np.flatnonzero(symbols == symbol)
        assert (
            matrix.rank(np.full(len(indices), symbol), indices + 1).tolist()
            == np.cumsum(symbols == symbol).tolist()
        )
        assert (
            matrix.select(symbol, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5),
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=4), min_size=1, max_size=5
    ),
)
def test_fm_index_finds_all_matches_within_document_boundaries(docs, phrases):
    docs = [*docs, *docs, [2]]
    offsets = lengths_to_offsets([len(doc) for doc in docs])
    index = FmIndex(np.array(sum(docs, []), np.int32), offsets, sample_every=5)
    matches = index.find(
        np.array([[PADDING] * (4 - len(phrase)) + phrase for phrase in phrases])
    )
    assert sorted(zip(*matches)) == [
        (phrase_id, start + position)
        for phrase_id, phrase in enumerate(phrases)
        for start, doc in zip(offsets, docs)
        for position in range(len(doc))
        if doc[position : position + len(phrase)] == phrase
    ]


def test_count_tree_has_no_false_negatives_and_prunes_most_candidates():
    rng = np.random.default_rng(0)
    bases = [rng.integers(0, 1 << 62, size) for size in rng.integers(1, 200, 40)]
    sets = [
        np.unique(np.append(base[rng.random(len(base)) < 0.9], base[0]))
        for base in bases
        for _ in range(15)
    ]
    tree = CountTree(sets, np.array([len(elements) for elements in sets]))
    for query in sets[::7]:
        candidates = set(tree.search(query, len(query), 80, np.ones(len(sets), bool)))
        similarities = [
            len(np.intersect1d(query, other)) / len(np.union1d(query, other))
            for other in sets
        ]
        assert {
            i for i, jaccard in enumerate(similarities) if jaccard >= 0.8
        } <= candidates and len(candidates) <= 15
