"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair's bytes encode to the same two tokens (van Antwerpen and Neubeck, 2024). So of
all tokens that end a prefix, exactly one is compatible with the last token of the preceding bytes.
An automaton enumerates these suffix tokens, the compatible one is stored, and backtracking through
the stored tokens gives the ids. This takes linear time even for an arbitrarily long word and needs
no merge queue.

Encoding and decoding are column expressions: they cause no shuffle and leave rows and other
columns unchanged.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tremora.errors import InputError
from tremora.llm.blocks import (
    LARGE_BLOCK_BYTES,
    TextBlock,
    bounded_slices,
    factorize,
    map_text_blocks,
)
from tremora.llm.pretokenize import find_piece_boundaries

_IDS_PER_DECODE_BATCH = 2**20
_MAX_CACHE_ENTRIES = 2**19
# Longer pieces are too rare to benefit from vectorization, so they are encoded one at a time.
_MAX_VECTORIZED_BYTES = 128


class Vocabulary:
    """A tokenizer's tokens and merges, with an automaton that finds the suffix tokens of a prefix.

    A state is the longest suffix of the input so far that is a prefix of some token. To enumerate
    the tokens ending there, start at ``longest[state]`` and follow the ``shorter`` suffix links.
    """

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special: dict[bytes, int],
    ) -> None:
        bytes_by_id = {
            token: data for data, token in (*tokens.items(), *special.items())
        }
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self.token_bytes = pa.array(token_bytes)
        self.length = np.array([len(data) for data in token_bytes])
        self.special = special
        self.merge_rank: dict[tuple[int, int], int] = {}
        # Maps each token reachable by merging to (merge rank, left token, right token).
        self.origin = {tokens[bytes([byte])]: (-1, -1, -1) for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            pair = tokens[left], tokens[right]
            if (
                pair[0] in self.origin
                and pair[1] in self.origin
                and self.stay_apart(*pair)
            ):
                self.origin[tokens[left + right]] = (rank, *pair)
            self.merge_rank[pair] = rank

        reachable = {bytes_by_id[token]: token for token in self.origin}
        self._states = sorted(
            {data[:n] for data in reachable for n in range(len(data) + 1)}
        )
        self._state_of = {prefix: state for state, prefix in enumerate(self._states)}
        self.longest = np.array(
            [_longest_suffix(prefix, reachable) for prefix in self._states]
        )
        self.shorter = np.array(
            [_longest_suffix(data[1:], reachable) for data in token_bytes]
        )

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming ``byte``. The initial state is 0."""
        return _longest_suffix(self._states[state] + bytes([byte]), self._state_of)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse rank order. The subtokens meeting at the boundary must not
        have a merge that ranks before the merge consuming either one. Ties go to the leftmost.
        """
        rank_limit = math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origin[left]
            right_rank, right_prefix, _ = self.origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Encoder:
    """A per-task BPE encoder that caches automaton transitions and pair compatibility checks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._step = _PairCache(vocabulary.step)
        self._compatible = _PairCache(vocabulary.stay_apart)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece once per block."""
        block = TextBlock(texts)
        boundaries = find_piece_boundaries(block, self.vocabulary.special)
        piece_codes, distinct_pieces = factorize(block.cut_at(boundaries))
        encoded = self._encode_pieces(distinct_pieces).take(piece_codes)
        piece_offsets = np.searchsorted(boundaries, block.offsets)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(piece_offsets), encoded.values
        )

    def _encode_pieces(self, distinct_pieces: pa.Array) -> pa.ListArray:
        pieces = TextBlock(distinct_pieces)
        starts = pieces.offsets[:-1]
        ends = pieces.offsets[1:]
        # last_tokens[i] is the last token of the prefix that ends before byte i.
        last_tokens = np.zeros(len(pieces.data) + 1, np.int64)
        is_short = ends - starts <= _MAX_VECTORIZED_BYTES
        self._fill_side_by_side(
            last_tokens, pieces.data, starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            last_tokens[start + 1 : end + 1] = self._last_tokens(
                pieces.data[start:end].tobytes()
            )
        for content, token in self.vocabulary.special.items():
            last_tokens[ends[pc.equal(distinct_pieces, content).to_numpy(False)]] = (
                token
            )

        is_boundary = np.arange(len(last_tokens)) == 0
        pos = ends
        while len(pos):
            is_boundary[pos] = True
            pos = pos - self.vocabulary.length[last_tokens[pos]]
            pos = pos[~is_boundary[pos]]
        boundaries = np.flatnonzero(is_boundary)
        ids = last_tokens[boundaries[1:]].astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, pieces.offsets), ids
        )

    def _last_tokens(self, piece: bytes) -> list[int]:
        """Return the last token of every prefix of ``piece``."""
        length = self.vocabulary.length.item
        shorter = self.vocabulary.shorter.item
        last_tokens, state = [], 0
        for byte in piece:
            state = self._step.one(state, byte)
            token = self.vocabulary.longest.item(state)
            while length(token) <= len(last_tokens):
                if self._compatible.one(last_tokens[-length(token)], token):
                    break
                token = shorter(token)
            last_tokens.append(token)
        return last_tokens

    def _fill_side_by_side(
        self,
        last_tokens: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Vectorized :meth:`_last_tokens`: fill ``last_tokens`` one prefix length at a time."""
        length = self.vocabulary.length
        shorter = self.vocabulary.shorter
        prefix_len, state = 0, np.zeros_like(starts)
        while len(starts):
            state = self._step.many(state, data[starts + prefix_len])
            prefix_len += 1
            pos = starts + prefix_len
            token = self.vocabulary.longest[state]
            while len(pos):
                last_tokens[pos] = token
                unresolved = length[token] < prefix_len
                pos, token = pos[unresolved], token[unresolved]
                unresolved = (
                    self._compatible.many(last_tokens[pos - length[token]], token) == 0
                )
                pos = pos[unresolved]
                token = shorter[token[unresolved]]
            has_more = starts + prefix_len < ends
            starts = starts[has_more]
            ends = ends[has_more]
            state = state[has_more]


class _PairCache(dict):
    """A memoization cache for a function of two integers, cleared when full."""

    def __init__(self, func: Callable[[int, int], int]) -> None:
        self._compute = func

    def __missing__(self, key: int) -> int:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(key, self._compute(*divmod(key, 2**32)))

    def one(self, first: int, second: int) -> int:
        return self[first << 32 | second]

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key_codes, keys = factorize(first << 32 | second)
        results = map(self.__getitem__, keys.to_numpy().tolist())
        return np.fromiter(results, np.int64, len(keys))[key_codes]


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format. Executors do not need the file.

    Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Truncation and padding are ignored. Any other
    setting that would change the ids raises ``InputError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores printable Latin-1 bytes as themselves and remaps the rest to U+0100 onwards.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    remapped = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = config["model"]["vocab"]
    raw_bytes = {
        name: name.translate(remapped).encode("latin-1")
        for name in ids.keys() - special
    }
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(raw_bytes[left], raw_bytes[right]) for left, right in pairs]
    tokens = {raw_bytes[name]: ids[name] for name in raw_bytes}
    return Vocabulary(
        tokens, merges, {name.encode(): token for name, token in special.items()}
    )


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode ``text`` of any length as token ids. Null or empty text gives an empty array.

    Special tokens found in the text are mapped to their ids, but none are added.
    """
    return map_text_blocks(
        Encoder(vocabulary).encode, text, "array<int>", LARGE_BLOCK_BYTES
    )


def encode_packed(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Like :func:`encode`, but pack the ids into a binary value of little-endian uint32s."""
    encoder = Encoder(vocabulary)

    def encode_and_pack(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    return map_text_blocks(encode_and_pack, text, "binary", LARGE_BLOCK_BYTES)


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = vocabulary.token_bytes

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_DECODE_BATCH
            ):
                yield _decode(batch[row_slice], token_bytes)

    return F.arrow_udf(decode_batches, "string")(ids)


def round_trip(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        decoded = _decode(ids, vocabulary.token_bytes)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return_type = "struct<ids: array<int>, decoded: string>"
    return map_text_blocks(encode_and_decode, text, return_type, LARGE_BLOCK_BYTES)


def _longest_suffix(data: bytes, lookup: dict[bytes, int]) -> int:
    while data and data not in lookup:
        data = data[1:]
    return lookup.get(data, -1)


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = TextBlock(token_bytes.take(pc.if_else(in_range, ids, None)))
    token_offsets = np.append(
        0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    texts = tokens.cut_at(tokens.offsets[token_offsets]).to_numpy(False)
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
