"""Language-agnostic document statistics for distinguishing prose from boilerplate, spam and noise.

Words are split on whitespace, and blank lines are not counted. All statistics are 0 for a null or
empty text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from vacancylens.functions.values import ColumnOrName
from vacancylens.llm.arrays import get_lengths, find_run_starts, rolling_hashes
from vacancylens.llm.tasks import map_texts

_SENTENCE_ENDS = tuple('.!?…。"”»')
_PUNCTUATION = ".,;:'’-()"
_SHORT_WORD = 3
_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL = _KINDS = range(6)


class Statistics(NamedTuple):
    characters: float
    letter_share: float
    upper_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    words: float
    mean_word_length: float
    longest_word: float
    short_word_share: float
    plain_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_trigram_share: float
    words_per_line: float
    repeated_line_share: float
    ended_line_share: float


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct column with the fields of ``Statistics``."""
    return map_texts(
        _compute_batch_statistics,
        f"struct<{', '.join(f'{name} double' for name in Statistics._fields)}>",
        text,
    )


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    return (
        _DIGIT
        if char.isdigit()
        else _SPACE if char.isspace() else _MARK if char in _PUNCTUATION else _SYMBOL
    )


def _compute_batch_statistics(chunk: Sequence[bytes]) -> list[Statistics]:
    texts = [data.decode(errors="replace") for data in chunk]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    kind_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
    distinct_code_points = np.flatnonzero(kind_lookup)
    kind_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    kinds_per_text = np.split(kind_lookup[code_points], np.cumsum(get_lengths(texts)))
    return [
        _compute_statistics(text, np.bincount(kinds, minlength=len(_KINDS)).tolist())
        for text, kinds in zip(texts, kinds_per_text)
    ]


def _safe_ratio(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator else 0.0


def _compute_statistics(text: str, kind_counts: list[int]) -> Statistics:
    words = text.split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_lengths = get_lengths(words)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    frequencies = np.diff(find_run_starts(np.sort(hashes)), append=len(words))
    trigrams = np.sort(rolling_hashes(hashes, 3))
    num_letters = kind_counts[_LOWER] + kind_counts[_UPPER]
    return Statistics(
        characters=float(len(text)),
        letter_share=_safe_ratio(num_letters, len(text)),
        upper_share=_safe_ratio(kind_counts[_UPPER], num_letters),
        digit_share=_safe_ratio(kind_counts[_DIGIT], len(text)),
        punctuation_share=_safe_ratio(kind_counts[_MARK], len(text)),
        symbol_share=_safe_ratio(kind_counts[_SYMBOL], len(text)),
        words=float(len(words)),
        mean_word_length=_safe_ratio(len(text) - kind_counts[_SPACE], len(words)),
        longest_word=float(word_lengths.max(initial=0)),
        short_word_share=_safe_ratio(
            np.count_nonzero(word_lengths <= _SHORT_WORD), len(words)
        ),
        plain_word_share=_safe_ratio(sum(map(str.isalpha, words)), len(words)),
        distinct_word_share=_safe_ratio(len(frequencies), len(words)),
        top_word_share=_safe_ratio(frequencies.max(initial=0), len(words)),
        repeated_trigram_share=_safe_ratio(
            np.count_nonzero(trigrams[1:] == trigrams[:-1]), len(trigrams)
        ),
        words_per_line=_safe_ratio(len(words), len(lines)),
        repeated_line_share=_safe_ratio(len(lines) - len(set(lines)), len(lines)),
        ended_line_share=_safe_ratio(
            sum(line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)
        ),
    )
