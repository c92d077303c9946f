r"""Byte-level pre-tokenization: split text into pieces whose boundaries no token can cross.

The pieces are the matches of this pattern, computed for a whole block at once from character classes::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import pre_tokenizers

from tremora.llm.blocks import TextBlock, factorize

_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")
# One example per character class (letter, number, other). The index is the class id; whitespace is last.
_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE = len(_CLASS_EXAMPLES)


def find_piece_boundaries(
    block: TextBlock, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of piece boundaries in valid UTF-8 texts. A special token is one piece."""
    data, raw_bytes = block.data, block.data.tobytes()
    special_spans = _find_special_token_spans(raw_bytes, block.offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[block.offsets] = True
    for start, end in special_spans:
        is_hard_boundary[start] = is_hard_boundary[end] = True

    byte_classes = _classify_bytes(block)
    is_class_change = byte_classes[1:] != byte_classes[:-1]
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= is_class_change & (data[:-1] != ord(" "))
    # Split a whitespace run before its last character (up to three bytes) if more text follows.
    last_space_starts = np.flatnonzero(
        is_class_change & (byte_classes[:-1] == _WHITE_SPACE) & ~is_hard_boundary[1:-1]
    )
    for _ in range(2):
        last_space_starts -= data[last_space_starts] & 0xC0 == 0x80
    is_boundary[last_space_starts] = True
    for start, end in (match.span() for match in _CONTRACTION.finditer(raw_bytes)):
        if is_boundary[start] and not (
            is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
        ):
            is_boundary[start + 1], is_boundary[end] = False, True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_special_token_spans(
    raw_bytes: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    if not special_tokens or not pattern.search(raw_bytes):
        return []
    return [
        match.span()
        for text_span in pairwise(offsets)
        for match in pattern.finditer(raw_bytes, *text_span)
    ]


def _classify_bytes(block: TextBlock) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = _classify_characters([chr(byte) for byte in range(128)]).take(
        block.data, mode="clip"
    )
    non_ascii_indices = np.flatnonzero(block.data >= 0x80)
    starts = non_ascii_indices[block.data[non_ascii_indices] >= 0xC0]
    byte_lengths = 2 + (block.data[starts] >= 0xE0) + (block.data[starts] >= 0xF0)
    character_codes, characters = factorize(block.spans(starts, starts + byte_lengths))
    character_classes = _classify_characters(
        [character.decode() for character in characters.to_pylist()]
    )
    byte_classes[non_ascii_indices] = np.repeat(
        character_classes[character_codes], byte_lengths
    )
    return byte_classes


def _classify_characters(characters: list[str]) -> np.ndarray:
    # Unicode versions classify thousands of letters differently, so defer to the tokenizers library.
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = (
        [len(pre_tokenize(example + c)) == 1 for example in _CLASS_EXAMPLES]
        for c in characters
    )
    return np.array(
        [[*matches, True].index(True) for matches in class_matches], np.uint8
    )
