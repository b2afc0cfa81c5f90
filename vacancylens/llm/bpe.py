"""Byte-level BPE tokenization, with merges vectorized across words.

Each task processes its partition in blocks of several megabytes and deduplicates the words in each
block. An inverted index from token pair to positions is used to apply every merge in rank order
to all of those words at once, and only the neighbours of a merged position are reindexed.
A word's tokens do not depend on its block, so no shuffle is needed.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from vacancylens.functions.values import ColumnOrName, to_column
from vacancylens.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    find_run_starts,
    iter_batch_slices,
)
from vacancylens.llm.tasks import BATCH_BYTES, broadcast, map_texts

# Pre-tokenization pattern for the 50k byte-level vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, as hexadecimal code points. The regex module recognizes
# them, but tiktoken, which produces the token ids at serving time, splits them as symbols.
_NEWER_THAN_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[0]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)

# Marks word boundaries and positions whose token was merged into its left neighbour.
_SENTINEL_TOKEN = (1 << 31) - 1
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, and the merge rule that produces each. A token's id is its rank."""

    tokens: Sequence[bytes | None]
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Reconstruct the merge rules. Fails unless the ranks cover all bytes and come from BPE training."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            _find_last_merge(token, ranks): rank
            for token, rank in ranks.items()
            if len(token) > 1
        }
        # Append a sentinel larger than any pair so that binary search results stay in bounds.
        pairs, pair_ranks = np.array(
            [*sorted(merges.items()), (np.iinfo(np.int64).max, _SENTINEL_TOKEN)]
        ).T
        return cls(
            tokens=[
                tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)
            ],
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=pairs.copy(),
            pair_ranks=pair_ranks.copy(),
        )


def _pack_pair(left, right):
    return left << 32 | right


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> int:
    """Return the packed pair that remains after applying all earlier merges to the token's bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidate_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(candidate_ranks) >= token_rank:
            raise ValueError(f"token {token!r} is not the merge of two earlier tokens")
        merge_index = candidate_ranks.index(min(candidate_ranks))
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return _pack_pair(ranks[parts[0]], ranks[parts[1]])


class _MergeReplay:
    """BPE merge state: one doubly linked list of all words' tokens, and an index from mergeable pair to positions."""

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._word_gaps = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b" "
        )[0].as_py()
        self._token = vocabulary.byte_ids[
            np.frombuffer(b" %b " % joined_words, np.uint8)
        ]
        self._token[self._word_gaps] = _SENTINEL_TOKEN
        positions = np.arange(len(self._token), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._queue: list[tuple[int, int]] = []
        for batch in np.array_split(
            positions[:-1], len(positions) // _TOKENS_PER_BATCH + 1
        ):
            self._index(batch)

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._queue:
            self._merge(*heapq.heappop(self._queue))
        token_positions = np.flatnonzero(self._token != _SENTINEL_TOKEN)
        offsets = np.searchsorted(token_positions, self._word_gaps)
        return pa.ListArray.from_arrays(offsets, self._token[token_positions])

    def _pairs_at(self, positions: np.ndarray) -> np.ndarray:
        return _pack_pair(
            self._token.take(positions).astype(np.int64),
            self._token.take(self._next.take(positions)),
        )

    def _index(self, positions: np.ndarray) -> None:
        pairs = self._pairs_at(positions)
        pair_indices = np.searchsorted(self._vocabulary.pairs, pairs)
        mergeable = np.flatnonzero(self._vocabulary.pairs[pair_indices] == pairs)
        mergeable = mergeable[np.argsort(pair_indices[mergeable])]
        pair_indices = pair_indices[mergeable]
        positions = positions[mergeable]
        for start, end in pairwise(
            [*find_run_starts(pair_indices).tolist(), len(pair_indices)]
        ):
            pair = int(self._vocabulary.pairs[pair_indices[start]])
            if pair not in self._positions:
                heapq.heappush(
                    self._queue,
                    (int(self._vocabulary.pair_ranks[pair_indices[start]]), pair),
                )
            self._positions[pair].append(positions[start:end])

    def _merge(self, rank: int, pair: int) -> None:
        positions = np.sort(np.concatenate(self._positions.pop(pair)))
        positions = positions[self._pairs_at(positions) == pair]
        if not len(positions):
            return
        positions = positions[find_run_starts(positions)]
        if pair >> 32 == pair & _SENTINEL_TOKEN:
            positions = self._without_overlaps(positions)
        right_positions = self._next[positions]
        self._token[positions], self._token[right_positions] = rank, _SENTINEL_TOKEN
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._index(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of identical tokens, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


def encode_block(
    texts: Sequence[bytes], vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> pa.ListArray:
    """Encode each text as token ids, applying the merges once to the block's distinct words."""
    chunks, chunk_offsets = _split_before_spaces(texts)
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    word_lists = pa.array(
        list(map(make_word_splitter(pattern), distinct_chunks)), pa.list_(pa.binary())
    )
    words = word_lists.values.dictionary_encode()
    word_token_ids = _MergeReplay(words.dictionary, vocabulary).run()
    chunk_token_ids = _concatenate(
        word_token_ids.take(words.indices), word_lists.offsets
    )
    return _concatenate(chunk_token_ids.take(chunks.indices), chunk_offsets)


def make_word_splitter(pattern: str) -> Callable[[bytes], list[str]]:
    """Build a pre-tokenizer that returns the pattern's matches, with letters and digits pinned to Unicode 16."""
    excluded_ranges = "".join(
        "-".join(chr(int(code_point, 16)) for code_point in span.split("-"))
        for span in _NEWER_THAN_UNICODE_16
    )
    pinned_pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda category: f"[{category[0]}--[{excluded_ranges}]]",
        pattern,
    )
    split_ascii = regex.compile(pattern).findall
    split_unicode = regex.compile(pinned_pattern, regex.VERSION1).findall
    return lambda data: (split_ascii if data.isascii() else split_unicode)(
        data.decode(errors="replace")
    )


def _split_before_spaces(
    texts: Sequence[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word boundaries, returning dictionary-encoded chunks and each text's chunk offset.

    A space followed by a non-whitespace character always starts a word. Most chunks are duplicates,
    so the expensive regex only has to split a small fraction of the text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(get_lengths(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BEGIN_SPACE[data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _concatenate(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def decode_block(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each token id list to bytes, or null if the list is null or contains a null or unknown id."""
    tokens = pa.array(vocabulary.tokens, pa.binary())
    decoded = [pa.array([], pa.binary())]
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    for batch_slice in iter_batch_slices(lengths, _TOKENS_PER_BATCH):
        flat_ids = ids[batch_slice].flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[batch_slice]),
            token_bytes,
            mask=ids[batch_slice].is_null(),
        )
        decoded.append(pc.binary_join(token_lists, b""))
    return pa.concat_arrays(decoded)


class Tokenizer:
    """Build column expressions for BPE encoding and decoding.

    Like standard pre-tokenization patterns, ``pattern`` must have no capturing groups and must start
    a new word at every space followed by a non-whitespace character.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ):
        self._vocabulary = broadcast(spark, vocabulary)
        self._pattern = pattern

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an ``array<int>`` of token ids. Null or empty text yields an empty array.

        Special tokens are treated as ordinary text, identical pairs merge from left to right, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        def encode_texts(texts: list[bytes]) -> pa.Array:
            return encode_block(texts, vocabulary.value, pattern)

        return map_texts(encode_texts, "array<int>", text, chunk_bytes=BATCH_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes, or null if the array is null or contains a null or unknown id."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return decode_block(id_lists, vocabulary.value)

        return decode_ids(to_column(ids))

    def round_trip(self, text: ColumnOrName, packed: bool = False) -> Column:
        """Encode and decode the text in one call, returning a struct of ``ids`` and ``decoded`` bytes.

        If ``packed``, ids are serialized as little-endian unsigned 32-bit integers, as in a training file.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = encode_block(texts, vocabulary.value, pattern)
            decoded = decode_block(ids, vocabulary.value)
            if packed:
                ids = _to_binary_array(
                    ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
                )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result_type = (
            f"struct<ids {'binary' if packed else 'array<int>'}, decoded binary>"
        )
        return map_texts(encode_and_decode, result_type, text, chunk_bytes=BATCH_BYTES)
