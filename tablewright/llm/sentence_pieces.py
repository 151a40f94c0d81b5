"""SentencePiece encoding that tracks each piece's byte offsets in the original text.

Text is normalised with the model's character map, which records the source offset of each byte.
The result is split into words wherever no vocabulary piece could span two adjacent bytes, and BPE
merges run once per distinct word. A piece's id determines its length, so a cumulative sum gives
its offset in the normalised text, which the recorded alignment maps back to the source.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright.llm.batches import iter_text_chunks, release_freed_memory, utf8_bytes
from tablewright.llm.character_map import SPACE_MARK, AlignedTexts, CharacterMap
from tablewright.llm.tokenization import tokenizer_path
from tablewright.sources.folder import Folder

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODING_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


class _EncoderTables(NamedTuple):
    """Model data needed for encoding. ``merges`` is the serialised model without normalisation."""

    characters: CharacterMap
    merges: bytes
    piece_bytes: np.ndarray
    may_join: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with byte fallback, which tasks can rebuild."""

    definition: Broadcast
    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the one in ``$TOKENIZER_DIR``."""
        model_proto = Folder(spark, path or tokenizer_path(DEFAULT_MODEL)).read_bytes()
        return cls(
            *map(
                spark.sparkContext.broadcast, (model_proto, _compile_model(model_proto))
            )
        )

    def encode(self, text: Column, add_end: bool = True) -> Column:
        """Encode the full text as a struct of piece ``ids`` and span ``starts`` and ``ends``.

        The ids match the ``sentencepiece`` library. Spans are contiguous, zero-based, end-exclusive
        UTF-8 byte ranges in the original text. When one character produces several pieces, the
        last piece spans the character and the others have empty spans. The EOS token also has an
        empty span. Null text is treated as an empty string and produces no pieces.
        """
        tables = self.tables

        @F.arrow_udf(_ENCODING_SCHEMA)
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = SentencePieceProcessor(model_proto=tables.value.merges)
            for texts in batches:
                for chunk in iter_text_chunks(texts):
                    yield _encode(chunk, tables.value, encoder, add_end)
            release_freed_memory()

        return encode_batches(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text as ``sentencepiece`` does, skipping control ids.

        A null array decodes to "". Null and out-of-vocabulary ids decode as the unknown token.
        """
        model_proto = self.definition

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = SentencePieceProcessor(model_proto=model_proto.value)
            for batch in batches:
                raw_ids = batch.values.fill_null(-1).to_numpy()
                valid_ids = np.where(
                    (raw_ids >= 0) & (raw_ids < len(decoder)), raw_ids, decoder.unk_id()
                )
                spans = pairwise(batch.offsets.to_pylist())
                yield pa.array(
                    [decoder.decode(valid_ids[slice(*span)]) for span in spans],
                    pa.string(),
                )

        return decode_batches(F.coalesce(ids.cast("array<int>"), F.array()))


def encode_documents(
    documents: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Add a ``pieces`` column by applying `PieceModel.encode` to ``text``.

    All rows, including duplicates, and all other columns are preserved. An existing ``pieces``
    column is replaced. Texts are never truncated. Empty input returns no rows.
    """
    return documents.withColumn("pieces", model.encode(F.col("text"), add_end))


def _compile_model(model_proto: bytes) -> _EncoderTables:
    model = ModelProto.FromString(model_proto)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type != TrainerSpec.BPE or not trainer.byte_fallback:
        raise ValueError("Only BPE models with byte fallback are supported")
    has_user_symbols = any(
        piece.type == piece_types.USER_DEFINED for piece in model.pieces
    )
    if trainer.treat_whitespace_as_suffix or (
        has_user_symbols and normalizer.precompiled_charsmap
    ):
        raise ValueError(
            "Spaces as suffixes, and symbols that bypass the rules, are not supported"
        )

    piece_bytes = np.ones(len(model.pieces), np.int32)
    can_merge = np.zeros((256, 256), bool)
    # Never split before a UTF-8 continuation byte.
    can_merge[:, 0x80:0xC0] = True
    for piece_id, piece in enumerate(model.pieces):
        if piece.type != piece_types.BYTE:
            piece_utf8 = piece.piece.replace(SPACE_MARK, " ").encode()
            piece_bytes[piece_id] = len(piece_utf8)
            for pair in pairwise(piece_utf8):
                can_merge[pair] = True

    character_map = CharacterMap(
        normalizer.precompiled_charsmap,
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
    )
    normalizer.precompiled_charsmap = b""
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    return _EncoderTables(
        character_map, model.SerializeToString(), piece_bytes, can_merge.ravel()
    )


def _encode(
    texts: pa.StringArray,
    tables: _EncoderTables,
    encoder: SentencePieceProcessor,
    add_end: bool,
) -> pa.StructArray:
    source, source_offsets = utf8_bytes(texts)
    aligned = tables.characters.normalize(source, source_offsets)
    ids, id_offsets = _merge_words(aligned, tables.may_join, encoder)

    piece_lengths = tables.piece_bytes[ids]
    has_pieces = np.diff(id_offsets) > 0
    starts = aligned.origins[np.cumsum(piece_lengths) - piece_lengths]
    ends = np.roll(starts, -1)
    ends[id_offsets[1:][has_pieces] - 1] = aligned.ends[has_pieces]
    if add_end:
        ids = np.insert(ids, id_offsets[1:], encoder.eos_id())
        starts, ends = (
            np.insert(offsets, id_offsets[1:], aligned.ends)
            for offsets in (starts, ends)
        )
        id_offsets = id_offsets + np.arange(len(id_offsets), dtype=np.int32)
    text_starts = np.repeat(source_offsets[:-1], np.diff(id_offsets))
    columns = {"ids": ids, "starts": starts - text_starts, "ends": ends - text_starts}
    list_arrays = [
        pa.ListArray.from_arrays(id_offsets, values) for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _merge_words(
    aligned: AlignedTexts, can_merge: np.ndarray, encoder: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated piece ids of all texts and the offsets that delimit each text."""
    data = aligned.data
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~can_merge[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[aligned.edges] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    dict_array = words.dictionary_encode()
    unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = pa.array(
        encoder.encode(unique_words, num_threads=1), pa.list_(pa.int32())
    ).take(dict_array.indices)
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(offsets, aligned.edges)],
    )
