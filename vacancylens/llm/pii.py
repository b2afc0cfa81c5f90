"""Detect and mask personally identifiable information (PII).

Four regex rules produce the *base* spans, which are always kept. A semi-Markov conditional random field
(CRF) then segments the whole text and labels additional spans, such as names, national phone numbers
and obfuscated addresses. The model is broadcast and the corpus is not shuffled.
"""

import logging
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, transform, xxhash64

from vacancylens.llm.arrays import get_lengths, iter_batch_slices
from vacancylens.llm.columns import to_utf8_bytes
from vacancylens.llm.pii_examples import Example, Span, generate_synthetic_examples
from vacancylens.llm.pii_segments import (
    Tokens,
    concat_texts,
    luhn_sum,
    iter_token_chunks,
)
from vacancylens.llm.semi_crf import (
    OUTSIDE,
    Ceiling,
    Segments,
    SemiMarkovCrf,
    TokenBatch,
    TrainingBatch,
)
from vacancylens.llm.tasks import Edit, broadcast, edit_texts, map_texts

log = logging.getLogger(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000
SYNTHETIC_EXAMPLES = 3000
EPOCHS = 4
MAX_TOKENS = 16

_BATCH_CHARACTERS = 8192
_EXAMPLE_OVERHEAD = 128
_DIGIT_OR_AT = re.compile("[0-9@]")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FINDINGS_SCHEMA = (
    "struct<spans array<struct<kind string, start long, end long, base boolean>>,"
    " masks array<struct<kind string, start long, end long>>>"
)


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF, whose label ``n`` maps to ``kinds[n - 1]``, and the number of annotations skipped in training."""

    kinds: Sequence[str]
    ceiling: Ceiling
    field: SemiMarkovCrf
    skipped_annotations: int

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        epochs: int = EPOCHS,
        max_tokens: int = MAX_TOKENS,
    ) -> "PiiModel":
        batch_slices = iter_batch_slices(
            get_lengths([text for text, _ in examples]) + _EXAMPLE_OVERHEAD,
            _BATCH_CHARACTERS,
        )
        annotated = [
            _annotate(examples[batch_slice], max_tokens) for batch_slice in batch_slices
        ]
        kinds = sorted(
            {kind for _, entities in annotated for kind in entities.values()}
        )
        num_skipped = sum(len(spans) for _, spans in examples) - sum(
            len(entities) for _, entities in annotated
        )
        if num_skipped:
            log.warning(
                "%d annotations cannot be learned; see train_pii_model for the reasons",
                num_skipped,
            )

        bounds = [
            (_build_token_batch(tokens), np.array([*entities], int).reshape(-1, 2).T)
            for tokens, entities in annotated
        ]
        ceiling = Ceiling.fit(bounds, max_tokens, epochs)
        batches = [
            _build_training_batch(tokens, entities, ceiling, kinds)
            for tokens, entities in annotated
            if kinds
        ]
        return cls(
            kinds,
            ceiling,
            SemiMarkovCrf.fit([*filter(None, batches)], len(kinds), epochs),
            num_skipped,
        )

    def spans(self, texts: Sequence[str], prune: bool = True) -> list[list[Span]]:
        """Return the entity spans in each text's best segmentation. ``prune`` affects speed only, not the result."""
        (concatenated, text_starts), span_ends = (
            concat_texts(texts, self.ceiling.max_tokens),
            {},
        )

        def iter_candidates() -> Iterator[Segments]:
            # Identify each boundary by the next token's start offset, which is consistent across chunks.
            for tokens in iter_token_chunks(concatenated, self.ceiling.max_tokens):
                first, end, upper_bounds = self.ceiling.above(
                    _build_token_batch(tokens), self.field.floor() if prune else -np.inf
                )
                if len(first):
                    span_ends.update(
                        zip(tokens.start[end].tolist(), tokens.end[end - 1].tolist())
                    )
                    yield Segments(
                        tokens.start[first],
                        tokens.start[end],
                        tokens.segment_features(first, end),
                        upper_bounds,
                    )

        spans_by_text = [[] for _ in texts]
        for start, boundary, label in self.field.decode(iter_candidates()):
            text_idx = np.searchsorted(text_starts, start, "right") - 1
            offset = int(text_starts[text_idx])
            spans_by_text[text_idx].append(
                (self.kinds[label - 1], start - offset, span_ends[boundary] - offset)
            )
        return spans_by_text


def train_pii_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = EPOCHS,
    max_tokens: int = MAX_TOKENS,
) -> PiiModel:
    """Fit a model on at most ``max_examples`` annotated sentences or paragraphs, sampled by hash.

    ``labelled_df`` has ``text`` and ``spans`` (``kind``, ``start``, ``end``, in code points). A null
    array is treated as empty. Spans that exceed ``max_tokens`` tokens, contain a null, split a token
    or overlap an earlier span are skipped with a warning and counted in ``skipped_annotations``.
    A model trained without any spans predicts nothing, so only the base patterns apply.
    """
    spans = transform(
        "spans", lambda span: struct(span["kind"], span["start"], span["end"])
    )
    examples_df = labelled_df.select(
        to_utf8_bytes("text").alias("text"), spans.alias("spans")
    )
    sample = (
        examples_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    examples = [
        (data.decode(errors="replace"), [*map(tuple, annotations or ())])
        for data, annotations in sample
    ]
    return PiiModel.fit(examples, epochs, max_tokens)


@cache
def train_default_model() -> PiiModel:
    """Fit a model on synthetic sentences, for teams without their own annotations."""
    return PiiModel.fit(generate_synthetic_examples(SYNTHETIC_EXAMPLES))


def find_personal_data(
    docs: DataFrame, model: PiiModel, text: str = "text", output_col: str = "pii"
) -> DataFrame:
    """Add ``output_col``, a struct of ``spans`` (``kind``, ``start``, ``end``, ``base``) and ``masks``.

    Offsets are in code points. Spans are sorted by kind, base kinds first, and then by start. Base
    spans of different kinds may overlap. Predicted spans that overlap a base span are dropped.
    ``masks`` holds the same spans in text order, with overlaps merged. Null and empty texts have no spans.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return docs.withColumn(
        output_col,
        map_texts(
            lambda texts: _detect_batch(texts, broadcast_model.value),
            _FINDINGS_SCHEMA,
            text,
        ),
    )


def mask_personal_data(
    docs: DataFrame, model: PiiModel, text: str = "text"
) -> DataFrame:
    """Replace each detected span with a tag such as ``[EMAIL]``. All rows are kept and null text stays null."""
    broadcast_model = broadcast(docs.sparkSession, model)

    def build_mask_edits(texts: Sequence[bytes]) -> list[list[Edit]]:
        findings = _detect_batch(texts, broadcast_model.value)
        return [
            [(start, end, f"[{kind.upper()}]") for kind, start, end in masks]
            for _, masks in findings
        ]

    return docs.withColumn(text, edit_texts(build_mask_edits, text))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping regex matches that pass validation, in linear time."""
    if not _DIGIT_OR_AT.search(text):
        return
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from ``@``. A forward search is quadratic on long runs of letters."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _build_token_batch(tokens: Tokens) -> TokenBatch:
    return TokenBatch(tokens.token_features(), tokens.is_gap, tokens.firsts)


def _annotate(
    examples: Sequence[Example], max_tokens: int
) -> tuple[Tokens, dict[tuple[int, int], str]]:
    """Tokenise the examples and map each valid span's half-open token range to its kind."""
    concatenated, text_starts = concat_texts([text for text, _ in examples], max_tokens)
    (tokens,) = iter_token_chunks(concatenated, max_tokens, len(concatenated))
    idx_by_start, idx_by_end = (
        {pos: i for i, pos in enumerate(positions.tolist())}
        for positions in (tokens.start, tokens.end)
    )
    entities, prev_end_idx = {}, 0
    for offset, (text, spans) in zip(text_starts, examples):
        for kind, start, end in sorted(
            (span for span in spans if None not in span), key=lambda span: span[1:]
        ):
            start_idx = idx_by_start.get(offset + start, -1)
            end_idx = idx_by_end.get(offset + end, -1) + 1
            if (
                0 <= start < end <= len(text)
                and prev_end_idx <= start_idx < end_idx <= start_idx + max_tokens
            ):
                entities[start_idx, end_idx], prev_end_idx = kind, end_idx
    return tokens, entities


def _build_training_batch(
    tokens: Tokens,
    entities: dict[tuple[int, int], str],
    ceiling: Ceiling,
    kinds: Sequence[str],
) -> TrainingBatch | None:
    """Build a batch of entities and competing candidates. A gap between candidates starts a new sequence."""
    bounds = sorted(
        {
            *entities,
            *zip(
                *(
                    indices.tolist()
                    for indices in ceiling.rivals(_build_token_batch(tokens))
                )
            ),
        }
    )
    if not bounds:
        return None
    first, end = np.array(bounds).T
    labels = np.array(
        [
            kinds.index(entities[pair]) + 1 if pair in entities else OUTSIDE
            for pair in bounds
        ]
    )
    sequence_starts = first[
        np.append(True, first[1:] > np.maximum.accumulate(end)[:-1])
    ]
    return TrainingBatch(
        Segments(first, end, tokens.segment_features(first, end)),
        sequence_starts,
        labels,
    )


def _detect_batch(batch: Sequence[bytes], model: PiiModel) -> list[tuple[list, list]]:
    texts = [data.decode(errors="replace") for data in batch]
    return [*map(_combine_spans, texts, model.spans(texts))]


def _combine_spans(text: str, proposed: Sequence[Span]) -> tuple[list, list]:
    base_spans = list(find_base_spans(text))
    is_covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        is_covered[start:end] = True
    model_spans = [
        (kind, start, end)
        for kind, start, end in proposed
        if not is_covered[start:end].any()
    ]
    spans = [(*span, True) for span in base_spans] + [
        (*span, False) for span in model_spans
    ]
    spans.sort(key=lambda span: ((*BASE_KINDS, span[0]).index(span[0]), span))
    return spans, _merge_overlapping_spans(base_spans + model_spans)


def _merge_overlapping_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by start offset and merge overlaps, keeping the kind of the first span."""
    merged = []
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if merged and start < merged[-1][2]:
            kind, start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((kind, start, end))
    return merged
