"""Tokenise text and extract token-level and segment-level features.

A token is a run of letters and digits, a line break, or any other single visible character. A segment
is any run of tokens up to a maximum length.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from vacancylens.llm.arrays import get_lengths, lengths_to_offsets
from vacancylens.llm.semi_crf import FEATURE_BITS

# Common given names in English, German, French and Spanish, and titles that precede a surname.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Lucas Luis
    Maria Marie Mark Mary Michael Nicolas Olivia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas William
""".split()
TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

# Words that are often capitalised in headings and proper nouns but are rarely part of a person's name.
COMMON_WORDS = """
    A About Act Agreement All An And Apache As At Attribution Bank Board By Center Chapter City College Commons
    Company Contact Copyright Corporation Council County Court Creative Das Data Dear Department Der Die East El
    European For Foundation Free From General Group Hello Home Hospital House If In Inc Institute International
    Is It Kingdom La Lake Le Les Library Licence License Los Ltd Machine More Name National New News North Of
    Office On Open Our Page Park Policy Press Privacy Project Public Read Republic Reserved Rights River School
    Science Section Service Services Software Source South State States System Systems Table Terms That The This
    Times To Union United University Use Version We West With World Your
""".split()

_GAP = "\0"
_TOKENS_BEFORE, _TOKENS_AFTER = 3, 2
_CHUNK_CHARACTERS = 1 << 16
_TOKEN = r"[^\S\n]*+(?:[^\W_]++|\S|\n)"
_SPACE, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
_GIVEN = 1
_TITLE = 2
_COMMON = 4
_SPELLED_SIGN = 8
_LEXICON_BITS = 19
# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid payment card number."""
    return sum(
        sum(divmod(int(digit) << (i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )


def concat_texts(texts: Sequence[str], max_tokens: int) -> tuple[str, np.ndarray]:
    """Concatenate texts with padding that no segment may cross. Also return each text's start offset."""
    separator = _GAP * _TOKENS_BEFORE
    end_padding = _GAP * (max_tokens + _TOKENS_AFTER)
    return separator + separator.join(texts) + end_padding, lengths_to_offsets(
        get_lengths(texts) + len(separator)
    )[:-1] + len(separator)


def iter_token_chunks(
    concatenated: str, max_tokens: int, chunk_size: int = _CHUNK_CHARACTERS
) -> Iterator["Tokens"]:
    """Yield token chunks that overlap just enough for every segment and its context to fit in one chunk."""
    token_re, overlap_re = (
        re.compile(f"(?:{_TOKEN}){{0,{n}}}")
        for n in (1, _TOKENS_BEFORE + max_tokens + _TOKENS_AFTER)
    )
    offset = 0
    while True:
        next_offset = token_re.match(
            concatenated, min(offset + chunk_size, len(concatenated))
        ).end()
        end = overlap_re.match(concatenated, next_offset).end()
        yield Tokens(concatenated[offset:end], offset, max_tokens)
        if end == len(concatenated):
            return
        offset = next_offset


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    combined = np.ones(1, np.uint64)
    for part in parts:
        combined = (
            combined ^ (combined >> np.uint64(29)) ^ np.asarray(part).astype(np.uint64)
        ) * np.uint64(_HASH_MULTIPLIER)
    return combined


def _hash_features(features: Sequence[tuple], num_rows: int) -> np.ndarray:
    columns = np.empty((len(features), num_rows), np.int32)
    for i, parts in enumerate(features):
        columns[i] = _combine_hashes(i + 2, *parts) >> np.uint64(64 - FEATURE_BITS)
    return columns.T


def _classify_char(char: str) -> tuple[int, int]:
    """Return a character's class and its normalised code point."""
    if "0" <= char <= "9":
        return _DIGIT, ord("0")
    if char.isalnum():
        return _UPPER if char.isupper() else _LOWER, ord(char.lower()[0])
    return (
        (_MARK, ord("\n"))
        if char in ("\n", _GAP)
        else (_SPACE, 0) if char.isspace() else (_MARK, ord(char))
    )


class _Words:
    """The ``start`` and ``end`` offsets of each token in a text, and a hash that ignores case and digit values."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        unique_points = np.flatnonzero(np.bincount(self.points))
        lookup = np.zeros((2, unique_points[-1] + 1), np.uint32)
        lookup[:, unique_points] = np.array(
            [_classify_char(chr(point)) for point in unique_points]
        ).T
        self.kinds, self.folded = (
            lookup[0].astype(np.uint8)[self.points],
            lookup[1][self.points],
        )

        is_token_char = self.kinds != _SPACE
        is_alnum = self.kinds >= _LOWER
        is_continuation = np.append(False, is_alnum[1:] & is_alnum[:-1])
        self.start = np.flatnonzero(is_token_char & ~is_continuation)
        self.end = np.flatnonzero(is_token_char & ~np.roll(is_continuation, -1)) + 1
        bigram_hashes = (
            self.folded + np.roll(self.folded, 1) * is_continuation * np.uint32(8191)
        ) * np.uint32(_HASH_MULTIPLIER >> 32)
        self.word = self.per_token(bigram_hashes * (bigram_hashes >> np.uint32(13)))

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values over each token. Values must be 0 for whitespace."""
        prefix_sums = np.cumsum(values, dtype=np.uint32)[self.end - 1]
        return np.diff(prefix_sums, prepend=np.uint32(0))


def _build_lexicon(words_by_flag: dict[int, Sequence[str]]) -> np.ndarray:
    """Build a lookup table of word list membership flags, indexed by the high bits of a word's hash."""
    flags = np.zeros(1 << _LEXICON_BITS, np.uint8)
    for flag, words in words_by_flag.items():
        flags[_Words(" ".join(words)).word >> (32 - _LEXICON_BITS)] |= flag
    return flags


_LEXICON = _build_lexicon(
    {
        _GIVEN: GIVEN_NAMES,
        _TITLE: TITLES,
        _COMMON: COMMON_WORDS,
        _SPELLED_SIGN: ("at", "dot"),
    }
)


class Tokens:
    """The tokens of one chunk, with ``start`` and ``end`` as code point offsets into the concatenated text.

    The chunk owns the segments that start at a token index in ``firsts``; the other tokens provide context.
    """

    def __init__(self, text: str, offset: int, max_tokens: int):
        words = _Words(text)
        self.start = words.start + offset
        self.end = words.end + offset
        self.firsts = range(
            _TOKENS_BEFORE, len(self.start) - max_tokens - _TOKENS_AFTER
        )
        self.is_gap = words.points[words.start] == ord(_GAP)

        length = words.end - words.start
        first_char_kind = words.kinds[words.start]
        num_digits, num_upper = (
            words.per_token(words.kinds == kind).astype(np.int64)
            for kind in (_DIGIT, _UPPER)
        )
        self._word = words.word
        self._digits = num_digits
        self._is_word = first_char_kind >= _LOWER
        self._suffix = _combine_hashes(
            *(words.folded[np.maximum(words.end - i, words.start)] for i in (1, 2, 3))
        )
        self._flags = _LEXICON[words.word >> (32 - _LEXICON_BITS)]
        self._attached = words.start == np.roll(words.end, 1)
        self._capitalised = (
            (first_char_kind == _UPPER) & (num_digits == 0) & (num_upper < length)
        )
        self._outline = np.where(
            self._is_word & (num_digits < length), ord("a"), words.folded[words.start]
        )
        self._digit_values = words.points[words.kinds == _DIGIT] - ord("0")

        # Word shape distinguishes numbers and codes by length, and words only by case.
        length_bucket = np.where(
            num_digits == length,
            np.minimum(length, 24),
            (num_digits > 0) * (25 + (length > 4) + (length > 14)),
        )
        word_shape = (
            first_char_kind
            + 8 * (num_upper + num_digits == length)
            + 16 * length_bucket
        )
        self._shape = np.where(
            self._is_word & (self._flags & _SPELLED_SIGN == 0), word_shape, words.word
        )

    def token_features(self) -> np.ndarray:
        """Return hashed features for each token, including context from its neighbours."""
        shape = self._shape
        word = self._word
        attached = self._attached
        features = [
            (shape, attached, np.roll(shape, 1)),
            (shape, np.roll(attached, -1), np.roll(shape, -1)),
            (shape, np.roll(word, 1)),
            (self._digits > 0, self._capitalised, self._is_word),
            (word,),
        ]
        return _hash_features(features, len(word))

    def segment_features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return hashed features for each segment, given as the token range ``[first, end)``."""
        word = self._word
        shape = self._shape
        outline = self._outline
        attached = self._attached
        is_word = self._is_word
        capitalised = self._capitalised
        flags = self._flags
        num_tokens = end - first
        last = end - 1
        offsets = lengths_to_offsets(end - first)
        position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], num_tokens)
        token_idx = np.repeat(first, num_tokens) + position
        follows_space = ~attached[token_idx] & (position > 0)

        def sum_by_segment(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.uint64), offsets[:-1])

        num_words = sum_by_segment(is_word[token_idx])
        num_spaces = sum_by_segment(follows_space)
        shape_hash, outline_hash = (
            sum_by_segment(
                _combine_hashes(position, follows_space, values[token_idx], 0)
            )
            for values in (shape, outline)
        )
        num_at_signs, num_dots, num_colons, num_alpha_tokens = (
            sum_by_segment(outline[token_idx] == ord(char)) for char in "@.:a"
        )
        num_uncapitalised = sum_by_segment(
            (outline[token_idx] == ord("a")) & ~capitalised[token_idx] & follows_space
        )
        num_digits, passes_luhn, exceeds_octet = self._numbers(first, end)

        name_length = np.where(
            sum_by_segment(capitalised[token_idx]) == num_words,
            np.minimum(num_spaces + 1, 4),
            0,
        )
        follows_title = (
            flags[first - 1] | flags[first - 2] * ~is_word[first - 1]
        ) & _TITLE
        has_given_name = flags[first] & _GIVEN
        has_common_word = sum_by_segment(flags[token_idx] & (_COMMON | _TITLE)) > 0
        in_heading = capitalised[first - 1] & (follows_title == 0) | capitalised[end]
        first_word_repeats = word[first] == word[first + 1]
        features = [
            (),
            (num_tokens,),
            (np.minimum(num_uncapitalised, 2), num_spaces > 0),
            (shape_hash,),
            (outline_hash,),
            (outline_hash, sum_by_segment(exceeds_octet[token_idx]) > 0),
            (num_digits, passes_luhn),
            (num_digits, num_alpha_tokens),
            (num_at_signs, num_spaces, num_dots > 0),
            (num_colons, num_spaces, num_words),
            (num_spaces, num_words, num_tokens),
            (name_length, has_given_name, follows_title),
            (name_length, has_common_word, in_heading, first_word_repeats),
            (name_length > 0, has_common_word | in_heading | first_word_repeats),
            (word[first],),
            (word[last],),
            (self._suffix[first], capitalised[first], outline[first + 1]),
            (shape[first], shape[last]),
            (shape[last], shape[last - 1], num_tokens > 1),
            (attached[first], shape[first - 1]),
            (
                attached[first],
                outline[first - 1],
                attached[first - 1],
                outline[first - 2],
            ),
            (attached[end], shape[end]),
            (attached[end], outline[end], attached[end + 1], outline[end + 1]),
            (word[first - 1],),
            (word[first - 2], is_word[first - 1]),
            (word[first - 3], is_word[first - 1]),
        ]
        return _hash_features(features, len(first))

    def _numbers(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's digit count and Luhn check result, and a mask of the tokens that exceed 255."""
        values = self._digit_values
        offsets = lengths_to_offsets(self._digits)
        doubled = 2 * values - 9 * (values > 4)
        index_parity = np.arange(len(values)) % 2
        prefix_sums = np.stack(
            [
                lengths_to_offsets(np.where(index_parity == parity, doubled, values))
                for parity in (0, 1)
            ]
        )
        checksum = (
            prefix_sums[offsets[end] % 2, offsets[end]]
            - prefix_sums[offsets[end] % 2, offsets[first]]
        )

        exceeds_octet = self._digits > 3
        three_digit_idx = np.flatnonzero(self._digits == 3)
        exceeds_octet[three_digit_idx] = (
            values[offsets[three_digit_idx, None] + np.arange(3)] @ [100, 10, 1] > 255
        )
        return (
            np.minimum(offsets[end] - offsets[first], 34),
            checksum % 10 == 0,
            exceeds_octet,
        )
