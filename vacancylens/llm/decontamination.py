"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast, so the corpus is not shuffled. Each
task slides a window over its documents, looks up each hash, and verifies hits by comparing the words.

A word is a run of digits, ASCII letters (lower-cased) and non-ASCII characters. An item shorter than
the window size forms a single window. Null items and items without words match nothing.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from vacancylens.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from vacancylens.llm.columns import (
    row_digest,
    unique_column_name,
    to_utf8_bytes,
    remove_spans,
)
from vacancylens.llm.tasks import broadcast, map_texts
from vacancylens.operators.relational import union_all
from vacancylens.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 1 << 24

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_REPORT_SCHEMA = (
    "struct<n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<start long, end long, first_word long, end_word long>>>"
)

_BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    output: str = "contamination",
    doc_id: str = "doc_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add an ``output`` struct of ``n_words``, ``n_hit`` (matched word count), ``item_ids`` and ``spans``.

    ``benchmark`` must have ``item_id`` and ``text``. ``item_ids`` are distinct and sorted as strings; an
    item with a null id still matches but is not listed. A span is a maximal run of matched words, given
    as byte offsets (``start``, ``end``) and word offsets. Null and empty documents have no words.

    At most ``max_broadcast_bytes`` of items, or one oversized item, are loaded at a time. A larger
    benchmark needs one corpus scan per batch, and hits from earlier batches are joined to the last scan.
    """
    spark = docs.sparkSession
    join_key = unique_column_name(docs, f"{output}_key")
    prior_col = unique_column_name(docs, f"{output}_earlier")
    batches = _iter_benchmark_batches(benchmark, max_broadcast_bytes)
    index = broadcast(spark, _WindowIndex(next(batches), window_words))
    hits = []
    for batch in batches:
        scanned = docs.select(
            row_digest(doc_id, text).alias(join_key),
            _scan_contamination(index, text).alias(prior_col),
        )
        hits.append(
            materialize(scanned.filter(col(prior_col)["n_hit"] > 0), "benchmark-hits")
        )
        index.destroy()
        index = broadcast(spark, _WindowIndex(batch, window_words))
    if not hits:
        return docs.withColumn(output, _scan_contamination(index, text))

    reports = (
        union_all(hits).groupBy(join_key).agg(collect_set(prior_col).alias(prior_col))
    )
    joined = docs.withColumn(join_key, row_digest(doc_id, text)).join(
        reports, join_key, "left"
    )
    return joined.withColumn(
        output, _scan_contamination(index, text, col(prior_col))
    ).drop(join_key, prior_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that match any benchmark window. ``options`` are passed to ``find_contamination``."""
    report_col = unique_column_name(docs, "contamination")
    scanned = find_contamination(docs, benchmark, output=report_col, **options)
    return scanned.filter(col(report_col)["n_hit"] == 0).drop(report_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Remove matched spans from each document, keeping all rows. Null and unmatched texts are unchanged."""
    report_col = unique_column_name(docs, "contamination")
    scanned = find_contamination(
        docs, benchmark, text=text, output=report_col, **options
    )
    return scanned.withColumn(text, remove_spans(text, col(report_col)["spans"])).drop(
        report_col
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[_BenchmarkItem]]:
    """Split the benchmark items into batches sized for broadcasting. Always yields at least one batch."""
    batch, batch_size = [], 0
    for item_id, data in benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        item_size = len(data) + len(item_id or "") + 1
        if batch and batch_size + item_size > max_bytes:
            yield batch
            batch, batch_size = [], 0
        batch.append((item_id, bytes(data)))
        batch_size += item_size
    yield batch


def _tokenize_and_hash(
    texts: Iterable[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a flat list of normalized words, their hashes, and each text's offset into the list."""
    words_by_text = [data.translate(_NORMALIZATION_TABLE).split() for data in texts]
    words = list(chain.from_iterable(words_by_text))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return words, hashes, lengths_to_offsets(get_lengths(words_by_text))


class _WindowIndex:
    """Hash index of benchmark word windows, with the normalized text needed to verify hits."""

    def __init__(self, items: Sequence[_BenchmarkItem], window_words: int):
        words, word_hashes, offsets = _tokenize_and_hash(data for _, data in items)
        word_counts = np.diff(offsets)
        item_widths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - item_widths + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        widths = np.repeat(item_widths, window_counts)
        self.widths = np.unique(widths).tolist()

        hashes = np.zeros(len(starts), np.uint64)
        for width in self.widths:
            hashes[widths == width] = rolling_hashes(word_hashes, width)[
                starts[widths == width]
            ]
        byte_offsets = lengths_to_offsets(get_lengths(words) + 1)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        locations = np.stack(
            [item_indices, byte_offsets[starts], byte_offsets[starts + widths] - 1],
            axis=1,
        )

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = locations[order].astype(np.int32)
        self._text = b" ".join(words)
        self._item_ids = [item_id for item_id, _ in items]
        # Prefilter on the leading hash bits so most windows skip the binary search.
        leading_bits = max(20, len(hashes).bit_length() + 2)
        self._shift = np.uint64(64 - leading_bits)
        self._occupied = np.zeros(1 << leading_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def probe(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return the input position and range of candidate windows for each hash found in the index."""
        positions = np.flatnonzero(self._occupied[hashes >> self._shift])
        low, high = (
            np.searchsorted(self._hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return zip(*(values[low < high].tolist() for values in (positions, low, high)))

    def verify(self, window: bytes, low: int, high: int) -> frozenset[str | None]:
        """Return the item ids of the candidates in ``[low, high)`` that match ``window`` exactly."""
        locations = self._places[low:high].tolist()
        return frozenset(
            self._item_ids[i]
            for i, start, end in locations
            if self._text[start:end] == window
        )


def _scan_contamination(
    index: Broadcast, text: str, *prior_report_cols: Column
) -> Column:
    def scan_texts(
        texts: list[bytes], prior_reports: Sequence[list[dict] | None] = ()
    ) -> list[dict]:
        words, hashes, offsets = _tokenize_and_hash(texts)
        hit_mask, item_ids = _mark_hits(index.value, words, hashes, offsets)
        for row, reports in enumerate(prior_reports):
            for report in reports or ():
                item_ids[row].add(frozenset(report["item_ids"]))
                for span in report["spans"]:
                    hit_mask[
                        offsets[row]
                        + span["first_word"] : offsets[row]
                        + span["end_word"]
                    ] = True
        return [
            _build_report(data, hit_mask[offsets[i] : offsets[i + 1]], item_ids[i])
            for i, data in enumerate(texts)
        ]

    return map_texts(scan_texts, _REPORT_SCHEMA, text, *prior_report_cols)


def _mark_hits(
    index: _WindowIndex, words: list[bytes], hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, dict[int, set[frozenset]]]:
    """Return a mask of the words inside verified windows, and the matched item ids for each text."""
    hit_mask = np.zeros(len(words), bool)
    item_ids = defaultdict(set)
    verified = {}
    word_to_row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for width in index.widths:
        for start, low, high in index.probe(rolling_hashes(hashes, width)):
            window = b" ".join(words[start : start + width])
            if window not in verified:
                verified[window] = index.verify(window, low, high)
            if (
                verified[window]
                and word_to_row[start] == word_to_row[start + width - 1]
            ):
                hit_mask[start : start + width] = True
                item_ids[word_to_row[start]].add(verified[window])
    return hit_mask, item_ids


def _build_report(data: bytes, hit_mask: np.ndarray, item_ids: set[frozenset]) -> dict:
    report = {"n_words": len(hit_mask), "n_hit": 0, "item_ids": [], "spans": []}
    if item_ids:
        word_bounds = _find_true_runs(
            np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8) != ord(" ")
        )
        report["n_hit"] = np.count_nonzero(hit_mask)
        report["item_ids"] = sorted(frozenset().union(*item_ids) - {None})
        report["spans"] = [
            (word_bounds[start, 0], word_bounds[end - 1, 1], start, end)
            for start, end in _find_true_runs(hit_mask)
        ]
    return report


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
