"""SentencePiece normalization that tracks the source offset of each normalized byte.

A model stores its rewrite rules as a precompiled character map: a double-array trie over UTF-8
bytes (Aoe, 1989) whose leaves point into a pool of replacement strings. The longest matching rule
applies at each position, and unmatched characters are copied unchanged. Trie traversal is
vectorized over all characters in a batch, advancing one byte per iteration.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE_MARK = "▁"

_SPACE = ord(" ")
# Bit masks for the fields of a trie unit. A leaf has the top bit set so it never matches a label.
_LABEL = 1 << 31 | 0xFF
_HAS_LEAF = 1 << 8
_WIDE_OFFSET = 1 << 9
_VALUE = (1 << 31) - 1


class AlignedTexts(NamedTuple):
    """Normalized texts, concatenated in ``data`` and delimited by the offsets in ``edges``.

    ``origins`` holds the source offset of each byte, and ``ends`` each text's source end offset.
    """

    data: np.ndarray
    edges: np.ndarray
    origins: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class CharacterMap:
    """A model's normalizer: optional precompiled rules and whitespace handling options."""

    compiled: bytes = b""
    adds_leading_space: bool = True
    squeezes_spaces: bool = False

    def normalize(self, source: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Normalize the UTF-8 texts in ``source``, delimited by ``offsets``.

        Spaces remain single bytes. `SPACE_MARK`, which represents a space in vocabulary pieces, is
        also converted to a space.
        """
        starts, sizes, data = self._rewrite(source, offsets)
        origins = np.repeat(starts, sizes)
        text_starts = offsets[:-1]
        text_ends = offsets[1:]
        if self.squeezes_spaces:
            text_starts = _skip_leading_spaces(starts, sizes, data, offsets)
            keep_mask = ~_is_extra_space(data, origins, offsets)
            data = data[keep_mask]
            origins = origins[keep_mask]
        if self.adds_leading_space:
            text_starts = text_starts[text_starts < text_ends]
            indices = np.searchsorted(origins, text_starts)
            data = np.insert(data, indices, _SPACE)
            origins = np.insert(origins, indices, text_starts)
        data, origins = _replace_space_marks(data, origins)
        if self.squeezes_spaces:
            data, origins, text_ends = _strip_trailing_spaces(data, origins, offsets)
        return AlignedTexts(data, np.searchsorted(origins, offsets), origins, text_ends)

    def _rewrite(
        self, source: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each rewrite step's source offset and output size, plus the output bytes."""
        starts = np.flatnonzero(source & 0xC0 != 0x80).astype(np.int32)
        sizes = np.diff(starts, append=len(source))
        if not self.compiled:
            return starts, sizes, source
        trie_bytes = int.from_bytes(self.compiled[:4], "little")
        trie = np.frombuffer(self.compiled, "<u4", trie_bytes // 4, offset=4)
        pool = np.frombuffer(self.compiled, np.uint8, offset=4 + trie_bytes)
        match_lengths, pool_offsets = _match_longest_rules(
            trie, source, starts, offsets
        )

        has_rule = match_lengths > 0
        terminators = np.flatnonzero(pool == 0)
        is_step_start = _step_start_mask(
            starts, match_lengths, np.flatnonzero(match_lengths > sizes)
        )
        matched_offsets = pool_offsets[has_rule]
        sizes[has_rule] = (
            terminators[np.searchsorted(terminators, matched_offsets)] - matched_offsets
        )
        read_offsets = np.where(has_rule, len(source) + pool_offsets, starts)[
            is_step_start
        ]
        starts = starts[is_step_start]
        sizes = sizes[is_step_start]
        indices = np.repeat(read_offsets - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        return starts, sizes, np.concatenate([source, pool])[indices]


def _match_longest_rules(
    trie: np.ndarray, source: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length (0 if none) and pool offset of the longest match at each start."""

    def decode_offset(units: np.ndarray) -> np.ndarray:
        return units >> 10 << ((units & _WIDE_OFFSET) >> 6)

    match_lengths, pool_offsets = np.zeros((2, len(starts)), np.int64)
    max_lengths = (
        np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets))) - starts
    )
    active = np.arange(len(starts))
    nodes = decode_offset(trie[:1])
    depth = 0
    while len(active):
        labels = source[starts[active] + depth]
        nodes, depth = nodes ^ labels, depth + 1
        units = trie[nodes]
        nodes = nodes ^ decode_offset(units)
        can_advance = units & _LABEL == labels
        is_match = can_advance & (units & _HAS_LEAF > 0)
        match_lengths[active[is_match]], pool_offsets[active[is_match]] = (
            depth,
            trie[nodes[is_match]] & _VALUE,
        )
        can_advance &= depth < max_lengths[active]
        active = active[can_advance]
        nodes = nodes[can_advance]
    return match_lengths, pool_offsets


def _step_start_mask(
    starts: np.ndarray, match_lengths: np.ndarray, multichar: np.ndarray
) -> np.ndarray:
    """Flag characters that start a rewrite step, given the indices of multi-character matches."""
    is_step_start = np.ones(len(starts), bool)
    for start, end in zip(
        multichar, np.searchsorted(starts, starts[multichar] + match_lengths[multichar])
    ):
        if is_step_start[start]:
            is_step_start[start + 1 : end] = False
    return is_step_start


def _skip_leading_spaces(
    starts: np.ndarray, sizes: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the source offset of each text's first step whose output is not a single space."""
    is_space = sizes == 1
    is_space[is_space] = data[np.cumsum(sizes)[is_space] - 1] == _SPACE
    non_space_starts = np.append(starts[~is_space], offsets[-1])
    return non_space_starts[np.searchsorted(non_space_starts, offsets[:-1])]


def _is_extra_space(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag a rewrite step's leading spaces when they start a text or follow another space."""
    is_space = data == _SPACE
    is_step_start = np.diff(origins, prepend=-1) > 0
    follows_space = np.append(True, is_space)
    follows_space[np.searchsorted(origins, offsets)] = True
    is_extra = frontier = is_space & is_step_start & follows_space[:-1]
    while (frontier := is_space & ~is_step_start & np.roll(frontier, 1)).any():
        is_extra = is_extra | frontier
    return is_extra


def _replace_space_marks(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK.encode()
    candidates = np.flatnonzero(data == first)
    matches = candidates[
        (data[candidates + 1] == second) & (data[candidates + 2] == third)
    ]
    if not len(matches):
        return data, origins
    data = data.copy()
    continuation_indices = np.concatenate([matches + 1, matches + 2])
    data[matches] = _SPACE
    return np.delete(data, continuation_indices), np.delete(
        origins, continuation_indices
    )


def _strip_trailing_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trimmed bytes, their source offsets, and each text's new source end offset."""
    bounds = np.searchsorted(origins, offsets)
    non_space_indices = np.flatnonzero(data != _SPACE)
    content_ends = np.append(0, non_space_indices + 1)[
        np.searchsorted(non_space_indices, bounds[1:])
    ]
    trimmed_ends = np.maximum(content_ends, bounds[:-1])
    source_ends = np.where(
        trimmed_ends < bounds[1:], np.append(origins, 0)[trimmed_ends], offsets[1:]
    )
    keep_mask = np.arange(len(data)) < np.repeat(trimmed_ends, np.diff(bounds))
    return data[keep_mask], origins[keep_mask], source_ends
