"""Compare token IDs, spans and decoded text with the sentencepiece library. All texts are synthetic."""

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tablewright.llm.queries import round_trip_sentence_pieces
from tablewright.llm.sentence_pieces import DEFAULT_MODEL, PieceModel, encode_documents
from tests.llm.support import documents, generate_text, read_sample_rows, table
from tests.support import to_multiset, collect_tuples

# Whitespace variants, combining marks, ligatures, and control and out-of-vocabulary characters.
FRAGMENTS = [
    *"ab e.\n\t\0\x01▁　 ́̈​�",
    *"éﬁ㍿ｶﾞ¨Ａ①😀𠮷각",
    *("  ", " the", "ing", "123", "<s>", "</s>", "<unk>", "<0x41>", "abc"),
]
CUSTOM_NORMALIZATION_RULES = [
    ("a", "x"),
    ("ab", ""),
    ("abc", "  y  z "),
    ("b e", "▁"),
    (".", " "),
]


def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(model_file()))


def reference_pieces(processor: SentencePieceProcessor, text: str) -> list[tuple]:
    return [
        (piece.id, piece.begin, piece.end)
        for piece in processor.encode_as_proto(text).pieces
    ]


@pytest.mark.parametrize(
    ("rules", "adds_space", "squeezes"),
    [
        (None, True, False),
        (None, False, True),
        ({"rule_name": "nmt_nfkc"}, True, True),
        ({"rule_name": "nfkc_cf"}, False, False),
        ({"norm_map": CUSTOM_NORMALIZATION_RULES}, True, True),
        ({"norm_map": CUSTOM_NORMALIZATION_RULES}, True, False),
    ],
)
def test_ids_and_spans_match_sentencepiece_across_normalizer_configs(
    spark, tmp_path, rules, adds_space, squeezes
):
    model_proto = ModelProto.FromString(model_file().read_bytes())
    if rules:
        serialized_spec = SentencePieceNormalizer(**rules).serialized_normalizer_spec()
        charsmap = NormalizerSpec.FromString(serialized_spec).precompiled_charsmap
        model_proto.normalizer_spec.precompiled_charsmap = charsmap
    model_proto.normalizer_spec.add_dummy_prefix = adds_space
    model_proto.normalizer_spec.remove_extra_whitespaces = squeezes
    path = tmp_path / "variant.model"
    path.write_bytes(model_proto.SerializeToString())

    rng = Random(0)
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)]
    docs_df = documents(spark, list(enumerate(texts)))
    encoded_df = encode_documents(
        docs_df, PieceModel.load(spark, str(path)), add_end=False
    )
    for text, *pieces in collect_tuples(encoded_df.select("text", "pieces.*")):
        assert list(zip(*pieces)) == reference_pieces(processor, text), ascii(text)


def test_spans_and_ids_round_trip_to_original_text(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "né 𠮷!",
        "né 𠮷!",
        generate_text(1, 500_000),
        "a" * 100_000,
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "pieces", F.lit(0)
    )
    encoded_df = encode_documents(docs_df, model)
    assert encoded_df.columns == docs_df.columns
    actual = collect_tuples(
        encoded_df.select("text", "pieces.*", model.decode(F.col("pieces.ids")))
    )
    assert to_multiset([row[:1] for row in actual]) == to_multiset(list(zip(texts)))
    for text, ids, starts, ends, decoded in actual:
        text_bytes = (text or "").encode()
        assert ids == library.encode(text or "", add_eos=True)
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(starts, ends))
            == text_bytes
        )
        assert starts[-1] == ends[-1] == len(text_bytes)
        assert decoded == (text or "")


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model, library):
    ids_df = table(
        spark,
        [(1, None), (2, []), (3, [264, None, -1, 32_000])],
        "n int, ids array<int>",
    )
    expected_text = library.decode([264, *[library.unk_id()] * 3])
    assert dict(collect_tuples(ids_df.select("n", model.decode(F.col("ids"))))) == {
        1: "",
        2: "",
        3: expected_text,
    }


def test_handles_empty_table_and_empty_texts(spark, model):
    assert (
        encode_documents(documents(spark, []), model).select("pieces").collect() == []
    )
    encoded_df = encode_documents(
        documents(spark, [(1, ""), (2, None)]), model, add_end=False
    )
    assert collect_tuples(encoded_df.select("pieces.*")) == [([], [], [])] * 2


def test_rejects_model_without_byte_fallback(spark, tmp_path):
    model_proto = ModelProto.FromString(model_file().read_bytes())
    model_proto.trainer_spec.byte_fallback = False
    (tmp_path / "variant.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(spark, str(tmp_path / "variant.model"))


def test_round_trip_job_digests_match_sentencepiece(spark, sample, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            len(text.encode()),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_sample_rows(sample, "documents")
    ]
    assert to_multiset(round_trip_sentence_pieces(spark, sample)) == to_multiset(
        expected
    )
