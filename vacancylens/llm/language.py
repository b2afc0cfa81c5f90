"""Language identification with support for multilingual documents.

Training counts the hashed character n-grams of all labelled documents. At inference, each document
is split into short segments, each assumed to be monolingual and scored by its n-grams.
Expectation-maximization (EM) estimates the share of each language, and a language is added to the
document's mixture only if it improves the likelihood by more than a penalty.

Text is normalized by lower-casing letters and collapsing each run of other characters to one space.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from vacancylens.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    rolling_hashes,
)
from vacancylens.llm.columns import unique_column_name, to_utf8_bytes
from vacancylens.llm.tasks import CHUNK_BYTES, broadcast, map_texts

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 4)
BUCKET_BITS = 18
MAX_MODEL_BYTES = 256 << 20
PENALTY = 2.0
MIN_SCORE = 0.4

_SMOOTHING = 0.01
_LETTERS_PER_SEGMENT = 32
_LETTERS_PER_BATCH = 1 << 19
_EM_STEPS = 12
_MAX_OPEN_COUNTERS = 32
_PREDICTION_SCHEMA = "struct<lang string, score double, mixture array<struct<lang string, share double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, bucket]`` is the log-likelihood of an n-gram, relative to all languages.

    A final sentinel bucket with weight 0 holds the n-grams that run past the end of a text.
    """

    languages: Sequence[str]
    bucket_bits: int
    weights: np.ndarray
    seen: np.ndarray


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    bucket_bits: int = BUCKET_BITS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on the n-gram counts of rows with a language label. Rows without letters are ignored.

    Each language has ``2 ** bucket_bits`` four-byte weights, regardless of the number of languages.
    The model is broadcast, so this raises ``ValueError`` if the labels would make it exceed ``max_model_bytes``.
    """
    df = labelled.select(
        col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
    )
    df = df.filter(col("lang").isNotNull())
    n_labels = df.select("lang").distinct().count()
    max_labels = max_model_bytes // (4 << bucket_bits)
    if n_labels > max_labels:
        raise ValueError(
            f"{n_labels} languages, but only {max_labels} fit: drop stray labels or raise max_model_bytes"
        )

    partial_counts = df.mapInArrow(
        partial(_count_ngrams, bucket_bits), "lang string, bucket long, n long"
    )
    counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
    )
    packed = counts.applyInArrow(
        lambda group: _pack_ngram_frequencies(group, bucket_bits),
        "lang string, rates binary",
    )
    freqs_by_lang = dict(sorted(packed.collect()))
    freqs = np.frombuffer(b"".join(freqs_by_lang.values()), np.float32).reshape(
        -1, (1 << bucket_bits) + 1
    )

    background = freqs.sum(axis=0) / max(1, len(freqs_by_lang))
    ratios = np.divide(freqs, background, out=np.ones_like(freqs), where=background > 0)
    weights = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    return LanguageModel(list(freqs_by_lang), bucket_bits, weights, background > 0)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = PENALTY,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add an ``output`` struct of the primary ``lang``, its ``score`` and the (``lang``, ``share``) ``mixture``.

    The score, from 0 to 1, is the expected fraction of the text in the primary language. It is low for
    mixed texts, very short texts and unknown scripts. Each additional language must improve the
    log-likelihood by ``penalty`` times the log of the text length. Ties are broken by language name.
    The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    """
    model_bc = broadcast(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: _identify_batch(texts, model_bc.value, penalty),
        _PREDICTION_SCHEMA,
        text,
    )
    return docs.withColumn(output, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
    fill: str | None = None,
) -> DataFrame:
    """Keep documents whose primary language is in ``languages`` (default: any) and scores at least ``min_score``.

    Nulls in the ``fill`` column are replaced with the detected language.
    A model with no languages cannot classify, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "language")
    is_allowed = col(prediction_col)["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    identified = identify_languages(docs, model, text=text, output=prediction_col)
    if fill:
        identified = identified.withColumn(
            fill, coalesce(fill, col(prediction_col)["lang"])
        )
    return identified.filter(
        is_allowed & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _normalize_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized code points and each text's offset into it."""
    padded = [f" {data.decode(errors='replace')} " for data in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    lookup = np.zeros(code_points.max() + 1, np.int32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, present)
    ]
    code_points = lookup[code_points]

    mask = code_points != ord(" ")
    offsets = lengths_to_offsets(get_lengths(padded))
    mask[1:] |= mask[:-1].copy()
    mask[offsets[:-1]] = True
    return code_points[mask], lengths_to_offsets(
        [np.count_nonzero(mask[start:end]) for start, end in pairwise(offsets)]
    )


def _ngram_buckets(
    letters: np.ndarray, offsets: np.ndarray, bits: int, start: int, end: int
) -> list[np.ndarray]:
    """For each n-gram length, return the hash buckets of the n-grams starting in ``letters[start:end]``.

    Buckets use several times as much memory as the letters, so long texts are hashed in batches.
    """
    result = []
    empty_text_offsets = offsets[:-1][np.diff(offsets) == 1]
    for length in NGRAM_LENGTHS:
        hashes = rolling_hashes(
            np.pad(letters[start : end + length - 1], (0, length - 1)), length
        )
        buckets = (hashes[: end - start] >> np.uint64(64 - bits)).view(np.int64)
        overrun_starts = [
            np.maximum(offsets[1:] - shift, offsets[:-1]) for shift in range(1, length)
        ]
        invalid_starts = np.concatenate([empty_text_offsets, *overrun_starts])
        buckets[
            invalid_starts[(start <= invalid_starts) & (invalid_starts < end)] - start
        ] = (1 << bits)
        result.append(buckets)
    return result


def _count_ngrams(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counters:
            lang, counts = counters.popitem()
            buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, data in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(data)
        for lang, texts in texts_by_lang.items():
            for chunk in iter_batch_slices(get_lengths(texts), CHUNK_BYTES):
                _accumulate_ngram_counts(counters[lang], texts[chunk], bits)
            if len(counters) > _MAX_OPEN_COUNTERS:
                yield from flush()
    yield from flush()


def _pack_ngram_frequencies(counts: pa.Table, bits: int) -> pa.Table:
    """Pack one language's counts (at most one per bucket) into a single row of relative frequencies."""
    totals = np.bincount(counts["bucket"], counts["n"], (1 << bits) + 1)
    return pa.table(
        {
            "lang": counts["lang"][:1],
            "rates": [(totals / totals.sum()).astype(np.float32).tobytes()],
        }
    )


def _accumulate_ngram_counts(
    counts: np.ndarray, texts: Sequence[bytes], bits: int
) -> None:
    letters, offsets = _normalize_code_points(texts)
    for start in range(0, len(letters), _LETTERS_PER_BATCH):
        for buckets in _ngram_buckets(
            letters, offsets, bits, start, start + _LETTERS_PER_BATCH
        ):
            np.add.at(counts, buckets, 1)


def _identify_batch(
    texts: Sequence[bytes], model: LanguageModel, penalty: float
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return predictions
    letters, offsets = _normalize_code_points(texts)
    lengths = np.diff(offsets)
    segments = _TextSegments(letters, offsets, model)
    shares = segments.select_languages(penalty * np.log(lengths + 1))
    scores = np.clip(segments.mean(segments.likelihood) * segments.familiar, 0, 1)

    for row in np.flatnonzero(lengths > 1):
        ranked = np.argsort(-shares[:, row], kind="stable")[
            : np.count_nonzero(shares[:, row])
        ]
        mixture = [(model.languages[i], shares[i, row]) for i in ranked]
        predictions[row] = (mixture[0][0], scores[ranked[0], row], mixture)
    return predictions


class _TextSegments:
    """Scored segments of a batch of texts. ``likelihood[language, segment]`` sums to 1 per segment.

    ``familiar`` is the fraction of each text's letters that were seen in training.
    """

    def __init__(self, letters: np.ndarray, offsets: np.ndarray, model: LanguageModel):
        lengths = np.diff(offsets)
        self._counts = -(-lengths // _LETTERS_PER_SEGMENT)
        self._first = lengths_to_offsets(self._counts)[:-1]
        text_idx = np.repeat(np.arange(len(lengths)), self._counts)
        starts = (
            offsets[text_idx]
            + concat_ranges(0, self._counts)
            * lengths[text_idx]
            // self._counts[text_idx]
        )

        bounds = np.append(starts, len(letters))
        log_scores = np.zeros((len(model.languages), len(starts)))
        seen_counts = np.zeros(len(starts), np.int64)
        for batch in iter_batch_slices(np.diff(bounds), _LETTERS_PER_BATCH):
            ngrams = _ngram_buckets(
                letters,
                offsets,
                model.bucket_bits,
                bounds[batch.start],
                bounds[batch.stop],
            )
            local_starts = starts[batch] - starts[batch.start]
            seen_counts[batch] = np.add.reduceat(
                model.seen[ngrams[0]], local_starts, dtype=np.int32
            )
            for lang_idx, weights in enumerate(model.weights):
                for buckets in ngrams:
                    log_scores[lang_idx, batch] += np.add.reduceat(
                        weights.take(buckets), local_starts
                    )
        self.familiar = np.add.reduceat(seen_counts, self._first) / lengths
        # Correct for overlapping n-grams, which count each letter this many times.
        log_scores /= sum(NGRAM_LENGTHS)
        self.likelihood = np.exp(
            np.maximum(log_scores - log_scores.max(axis=0), math.log(1e-30))
        )
        self.likelihood /= self.likelihood.sum(axis=0)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` over the segments of each text."""
        return np.add.reduceat(values, self._first, axis=-1) / self._counts

    def fit_shares(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return its language shares and log-likelihood."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = np.repeat(shares, self._counts, axis=1) * self.likelihood
            evidence = joint.sum(axis=0)
            shares = self.mean(joint / evidence)
        return shares, np.add.reduceat(np.log(evidence), self._first)

    def select_languages(self, cost: np.ndarray) -> np.ndarray:
        """Return the shares of the language set that maximizes log-likelihood minus ``cost`` per language.

        Languages are added in descending order of unconstrained share. The search stops once even the
        unconstrained log-likelihood, an upper bound, cannot offset the cost of another language.
        """
        n_languages = len(self.likelihood)
        best_shares, upper_bound = self.fit_shares(
            np.ones((n_languages, len(cost)), bool)
        )
        ranks = np.argsort(np.argsort(-best_shares, axis=0, kind="stable"), axis=0)
        best_score = np.full(len(cost), -np.inf)
        for size in range(1, n_languages + 1):
            can_improve = upper_bound - size * cost > best_score
            if not can_improve.any():
                break
            shares, log_likelihood = self.fit_shares(ranks < size)
            score = log_likelihood - size * cost
            improved = can_improve & (score > best_score)
            best_shares[:, improved], best_score[improved] = (
                shares[:, improved],
                score[improved],
            )
        return best_shares
