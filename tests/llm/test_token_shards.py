from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterclick.llm import tokenizing
from afterclick.llm.token_shards import TokenShard, TokenStore, write_token_shards
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    to_multiset,
    tokenizer_file,
)

END = 1
TEXT_FRAGMENTS = [
    *" \n\v\x1c\u00a0\u0301\u030cJeÉßΣİ.,",
    "'s",
    "12",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    return tokenizing.Encoder(tokenizer_json, END), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, END] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    texts = pa.array(["one two", "two three"])
    before = encoders[0].encode(texts)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    assert encoders[0].encode(texts) == before


@pytest.fixture(scope="module")
def rows():
    rng = Random(6)
    return [
        *(
            (doc_id, random_text(rng, rng.randrange(90)))
            for doc_id in rng.sample(range(500), 70)
        ),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_shards(
        documents(spark, rows),
        str(folder),
        tokenizer_file(),
        end_id=END,
        shard_tokens=2000,
    )
    return folder


@pytest.fixture(scope="module")
def stored(spark, folder):
    docs = TokenStore(spark, str(folder)).documents().orderBy("start").collect()
    return [
        (doc.doc_id, doc.start, np.frombuffer(doc.ids, "<u4").tolist()) for doc in docs
    ]


def test_shards_contain_all_rows_in_doc_id_order(rows, folder, stored):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, END)
        for doc_id, text in rows
    ]
    assert to_multiset([(doc_id, *ids) for doc_id, _, ids in stored]) == to_multiset(
        expected
    )
    assert [doc[0] for doc in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [doc[1] for doc in stored] == np.cumsum(
        [0, *(len(doc[2]) for doc in stored[:-1])]
    ).tolist()
    files = list(folder.glob("*.wm"))
    assert len(files) > 3 and sum(file.stat().st_size for file in files) < 2 * sum(
        len(doc[2]) for doc in stored
    )


def test_tokens_are_accessed_counted_and_located_without_decoding(
    spark, folder, stored
):
    store = TokenStore(spark, str(folder))
    tokens = [token for *_, ids in stored for token in ids]
    assert to_multiset(store.tokens_between(1500, 4700)) == to_multiset(
        list(enumerate(tokens))[1500:4700]
    )
    target = tokens[40]
    query_tokens = [END, target, 2, 1 << 20]
    assert dict(store.counts(query_tokens).collect()) == {
        token: tokens.count(token) for token in query_tokens
    }
    expected = [
        (start + i, doc_id, i)
        for doc_id, start, ids in stored
        for i, token in enumerate(ids)
        if token == target
    ]
    assert to_multiset(store.occurrences(target)) == to_multiset(expected)


def test_rejects_corrupt_shard_and_non_empty_output_directory(spark, folder, tmp_path):
    # Deliberately corrupt a copy of a shard.
    corrupted = bytearray(next(folder.glob("*.wm")).read_bytes())
    corrupted[-9] ^= 1
    (tmp_path / "damaged.wm").write_bytes(corrupted)
    with pytest.raises(zstandard.ZstdError):
        TokenShard.read((tmp_path / "damaged.wm").as_uri())
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, []), str(folder), tokenizer_file(), end_id=END
        )


def test_empty_input_produces_empty_store(spark, root):
    assert (
        write_token_shards(documents(spark, []), root, tokenizer_file(), end_id=END)
        .documents()
        .isEmpty()
    )
