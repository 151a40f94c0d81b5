"""Tokenize full texts with a vocabulary file from the ``tokenizers`` library.

Plain byte-level BPE never merges across word boundaries. For such a vocabulary, texts are split at
those boundaries in bulk and each distinct piece is encoded only once, which produces the same token
ids several times faster.
"""

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from posixpath import basename, dirname

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.batches import (
    iter_text_chunks,
    release_freed_memory,
    utf8_bytes,
    value_offsets,
)
from tablewright.sources.folder import Folder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_WORD_TERMINATORS = b".,;:!?\n"
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Every character with this lead byte is a letter, except for these two signs.
_LATIN_1_LEAD = 0xC3
_LATIN_1_SIGNS = "×÷".encode()
# Byte-level vocabularies map these bytes to code points from U+0100 up, and the rest to Latin-1.
_UNPRINTABLE_BYTES = (*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition. Token ids are packed as little-endian ``id_type``."""

    definition: Broadcast
    id_type: str
    splits_at_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file, by default the byte-level one in ``$TOKENIZER_DIR``."""
        path = path or tokenizer_path(DEFAULT_VOCABULARY)
        tokenizer_json = Folder(spark, dirname(path) or ".").read_text(basename(path))
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        return cls(
            spark.sparkContext.broadcast(definition),
            "<u2" if max(tokenizer.get_vocab().values()) < 2**16 else "<u4",
            _splits_at_words(json.loads(definition)),
        )

    def encoder(self) -> Callable[[pa.Array], Iterator[pa.BinaryArray]]:
        """Return a function that encodes texts as packed token ids, in chunks of a few megabytes.

        No special tokens are added.
        """
        tokenizer = Tokenizer.from_str(self.definition.value)
        cache = _PieceIdCache(tokenizer, self.id_type)

        def encode(texts: pa.Array) -> Iterator[pa.BinaryArray]:
            for chunk in iter_text_chunks(texts):
                if self.splits_at_words:
                    yield _encode_in_pieces(chunk, cache)
                else:
                    yield pa.array(map(cache.encode, chunk.to_pylist()), pa.binary())

        return encode

    def count_tokens(self, text: Column) -> Column:
        """Return the number of tokens in ``text``, or 0 if it is null."""

        @F.arrow_udf("long")
        def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            bytes_per_id = np.dtype(self.id_type).itemsize
            for texts in batches:
                release_freed_memory()
                for packed_ids in encode(texts):
                    yield pc.divide(pc.binary_length(packed_ids), bytes_per_id).cast(
                        pa.int64()
                    )
            # The worker is reused across tasks and would otherwise retain the encoder's memory.
            del encode
            release_freed_memory()

        return token_count_udf(F.coalesce(text, F.lit("")))


def tokenizer_path(name: str) -> str:
    """Return the URI of a file in the local ``$TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


class _PieceIdCache(dict):
    """A cache of packed token ids keyed by text piece, cleared entirely when full."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._pack = struct.Struct(f"<{np.dtype(id_type).char}").pack

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(self._pack, self._tokenizer.encode(text, add_special_tokens=False).ids)
        )

    def __missing__(self, piece: str) -> bytes:
        if _LATIN_WORD.fullmatch(piece):
            byte_level_text, _ = codecs.charmap_decode(
                piece.encode(), "strict", _BYTE_TO_UNICODE
            )
            packed_ids = b"".join(
                [self._pack(token.id) for token in self._merge(byte_level_text)]
            )
        else:
            packed_ids = self.encode(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids


def _encode_in_pieces(texts: pa.StringArray, cache: _PieceIdCache) -> pa.BinaryArray:
    data, text_offsets = utf8_bytes(texts)
    boundaries = _token_boundaries(data, text_offsets)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    dict_encoded = pieces.dictionary_encode()
    distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    packed_ids = pa.array(
        [cache[piece] for piece in distinct_pieces], pa.binary()
    ).take(dict_encoded.indices)
    output_offsets = pa.py_buffer(
        value_offsets(packed_ids)[np.searchsorted(boundaries, text_offsets)]
    )
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, output_offsets, packed_ids.buffers()[2]]
    )


def _token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of text boundaries and of split points no token can span."""

    def byte_mask(values: bytes) -> np.ndarray:
        lookup_table = bytes(byte in values for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    is_non_space = ~byte_mask(bytes(range(ord(" ") + 1)) + _WHITESPACE_LEAD_BYTES)
    is_letter_end = byte_mask(string.ascii_letters.encode()).copy()
    is_letter_end[1:] |= (data[:-1] == _LATIN_1_LEAD) & ~byte_mask(_LATIN_1_SIGNS)[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split before a word's leading space, unless that word belongs to the next text.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[text_offsets - 1] = False
    # Split between a letter and punctuation, and after a newline that follows a period.
    is_boundary[1:-1] |= is_letter_end[:-1] & byte_mask(_WORD_TERMINATORS)[1:]
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and definition["model"]["type"] == "BPE"
        and not definition["model"]["dropout"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
