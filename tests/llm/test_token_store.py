import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import token_store
from tablewright.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from tablewright.llm.queries import export_token_ids
from tablewright.llm.token_store import TokenStore, write_token_store
from tablewright.llm.tokenization import DEFAULT_VOCABULARY, Vocabulary
from tests.llm.support import documents, generate_text, read_sample_rows, table
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85　'.,×é́ßǅ日𝒳a1",
    "  ",
    ".\n",
    "'s",
    "The",
    "<|endoftext|>",
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_id_lists(encode, texts):
    id_buffers = (
        buffer
        for batch in encode(pa.array(["x", *texts])[1:])
        for buffer in batch.to_pylist()
    )
    return [np.frombuffer(buffer, "<u2").tolist() for buffer in id_buffers]


@pytest.fixture(scope="module")
def encode(vocabulary):
    assert vocabulary.splits_at_words
    return vocabulary.encoder()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encode, plain_ids, texts):
    assert encode_to_id_lists(encode, texts) == list(map(plain_ids, texts))


def test_encodes_whole_text_when_word_splitting_is_unsupported(spark):
    path = tokenizer_path("word_bpe_49k.json")
    text = "Plain  words, twice.\nPlain words"
    word_bpe_vocabulary = Vocabulary.load(spark, path)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not word_bpe_vocabulary.splits_at_words
    assert encode_to_id_lists(word_bpe_vocabulary.encoder(), [text]) == [expected]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(size):
    hashes = np.arange(size) * 3 - size
    slots = slot_indices(
        hashes, find_pilots(hashes)[bucket_indices(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 4]))


def test_edge_case_rows_round_trip_by_key_and_as_raw_files(
    spark, tmp_path, vocabulary, plain_ids
):
    texts = {
        -5: None,
        0: "",
        7: "a <|endoftext|>",
        9: generate_text(1, 60_000),
        2**62: "日本語\x00",
    }
    texts |= {key: generate_text(key, 20) for key in range(100, 160)}
    docs_df = documents(
        spark, [*texts.items(), (7, texts[7]), (7, "b"), (None, "no key")]
    )
    store_dir = tmp_path / "a store"
    write_token_store(
        docs_df, str(store_dir), vocabulary, 2, 30_000, keys_per_index_file=2
    )
    store = TokenStore.open(spark, str(store_dir))
    expected = {key: [*plain_ids(text), 2] for key, text in sorted(texts.items())}

    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]
    assert {key: store[key].tolist() for key in texts} == expected
    for missing_key in range(200, 300):
        with pytest.raises(KeyError):
            store[missing_key]
    lookup_keys_df = table(
        spark, [(7,), (7,), (None,), (0,), *zip(range(200, 300))], "doc_id long"
    )
    assert sorted(collect_tuples(store.fetch(lookup_keys_df))) == [
        (0, 1, 1, [2]),
        (7, 2, 4, expected[7]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), vocabulary, 2)


@pytest.mark.parametrize("sizes_per_task", [100, 10_000])
def test_shards_are_split_by_byte_size_when_long_texts_have_adjacent_ids(
    spark, output, vocabulary, plain_ids, monkeypatch, sizes_per_task
):
    monkeypatch.setattr(token_store, "_SIZES_SUMMED_PER_TASK", sizes_per_task)
    texts = {key: generate_text(key, 500 if key < 30 else 1) for key in range(400)}
    docs_df = documents(spark, [*texts.items(), *[(3, texts[3])] * 200])
    store = write_token_store(docs_df, output, vocabulary, 2, shard_text_bytes=8000)
    sizes_by_shard = {}
    for key, shard, *_ in sorted(collect_tuples(store.locate(store.keys(spark)))):
        sizes_by_shard.setdefault(shard, []).append(len(texts[key].encode()))
    assert list(sizes_by_shard) == list(range(len(sizes_by_shard)))
    assert max(sum(sizes[:-1]) for sizes in sizes_by_shard.values()) < 8000
    assert all(
        store[key].tolist() == [*plain_ids(text), 2] for key, text in texts.items()
    )


def test_empty_table(spark, output, vocabulary):
    store = write_token_store(documents(spark, []), output, vocabulary, 2)
    assert store.n_tokens == store.keys(spark).count() == 0
    assert store.fetch(table(spark, [(1,)], "doc_id long")).count() == 0
    with pytest.raises(KeyError):
        store[1]


def test_sample_checksums(spark, sample, plain_ids):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(collect_tuples(export_token_ids(spark, sample))) == expected
