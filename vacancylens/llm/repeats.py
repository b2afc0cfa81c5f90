"""Exact substring deduplication using a distributed suffix array.

A *window* is ``min_length`` consecutive bytes of a document. Its *anchor* (minimizer) is its
lowest-hashing substring of a quarter of that length, so equal windows have equal anchors. The suffix
array is partitioned into *buckets* by the anchor of each suffix's first window. No longest-common-prefix
(LCP) interval of depth ``min_length`` or more spans two buckets, so each can be scanned independently.
Adjacent windows usually share an anchor and are shuffled together as one *fragment*. In a periodic
region, such as a run of dashes, consecutive identical fragments are run-length encoded as one row.

1. Count the anchors and drop fragments whose anchor occurs only once, which is most of a corpus.
2. Extract and deduplicate the remaining fragments, keeping their counts.
3. Split oversized buckets by keying on progressively longer substrings of their windows.
4. Scan the suffix arrays for maximal repeats, and join each back to all copies of its fragment.

Repeats are confirmed by comparing bytes. They never cross document boundaries, but their occurrences
may be in the same document and may overlap.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from vacancylens.llm.arrays import (
    find_run_starts,
    iter_batch_slices,
    rolling_hashes,
    rolling_min,
)
from vacancylens.llm.columns import unique_column_name, to_utf8_bytes, remove_spans
from vacancylens.llm.shuffles import split_skewed_keys, store
from vacancylens.llm.suffix_array import maximal_repeats
from vacancylens.llm.tasks import map_texts
from vacancylens.operators.relational import union_all

MIN_LENGTH = 200
MAX_BUCKET_FRAGMENTS = 1024

_CHUNK_WINDOWS = 1 << 16
_BLOCK_FRAGMENTS = 512
_BATCH_FRAGMENTS = 8192
_SPLIT_FACTOR = 6

# 128-bit key of the owner: the document or longer fragment that contains a fragment or repeat.
_OWNER_KEY = ["owner_high", "owner_low"]
_FRAGMENT_SCHEMA = "owner_high long, owner_low long, start long, bucket long, lead long, data binary, times long"
_REPEAT_SCHEMA = (
    "owner_high long, owner_low long, start long, length long, repeat_id binary"
)


@dataclass(frozen=True)
class _SearchSettings:
    min_length: int
    max_bucket_fragments: int
    nested: bool

    def __post_init__(self):
        if self.min_length < 1:
            raise ValueError("min_length must be at least 1")

    @property
    def anchor_length(self) -> int:
        return math.ceil(self.min_length / 4)

    @property
    def anchor_places(self) -> int:
        return self.min_length - self.anchor_length + 1


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Return one row per occurrence of each repeat: ``repeat_id``, ``length``, ``doc_id`` and ``start``.

    The rows for a ``repeat_id`` list every occurrence of that byte sequence in the corpus. Repeats are
    maximal, with one exception: a group ends at a substring that covers a whole fragment and also
    occurs elsewhere. That substring forms a separate group with all of its occurrences.
    """
    search = _SearchSettings(min_length, max_bucket_fragments, nested=True)
    doc_keys = docs.select(
        *_content_key(doc_id, to_utf8_bytes(text)), col(doc_id).alias("doc_id")
    )
    repeats = _merge_across_fragments(
        _find_corpus_repeats(docs, doc_id, text, search)
    ).join(doc_keys, _OWNER_KEY)
    return repeats.select(
        lower(F.hex("repeat_id")).alias("repeat_id"), "length", "doc_id", "start"
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "deduplicated",
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Add an ``output`` struct column with the ``removed`` byte spans (``start``, ``end``) and the ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs at another position.
    All occurrences are removed, so no tie-breaking is needed, and duplicate rows count as repeats. Ids
    may be null or duplicated. Nothing is removed from null or short texts. ``kept`` is binary because a
    span boundary may fall inside a multi-byte character. ``max_bucket_fragments`` limits the work per
    task and never changes the result.
    """
    search = _SearchSettings(min_length, max_bucket_fragments, nested=False)
    by_owner = _merge_overlaps(
        _find_corpus_repeats(docs, doc_id, text, search)
    ).groupBy(*_OWNER_KEY)
    spans = store(
        by_owner.agg(sort_array(collect_list(struct("start", "end"))).alias("spans")),
        "repeat-spans",
    )

    high_col, low_col, spans_col = (
        unique_column_name(docs, f"{output}_{name}") for name in spans.columns
    )
    keyed_docs = docs.withColumns(
        dict(zip((high_col, low_col), _content_key(doc_id, to_utf8_bytes(text))))
    )
    removed_spans = coalesce(col(spans_col), F.array())
    remaining_bytes = remove_spans(to_utf8_bytes(text), removed_spans).cast("binary")
    joined = keyed_docs.join(
        spans.toDF(high_col, low_col, spans_col), [high_col, low_col], "left"
    )
    result = struct(removed_spans.alias("removed"), remaining_bytes.alias("kept"))
    return joined.withColumn(output, result).drop(high_col, low_col, spans_col)


def _content_key(*cols: Column | str) -> list[Column]:
    return [xxhash64(lit(name), *cols).alias(name) for name in _OWNER_KEY]


def _fragment_key() -> list[Column]:
    return _content_key("bucket", "data")


def _find_corpus_repeats(
    docs: DataFrame, doc_id: str, text: str, search: _SearchSettings
) -> DataFrame:
    texts = docs.select(
        *_content_key(doc_id, to_utf8_bytes(text)), to_utf8_bytes(text).alias("data")
    )
    texts = texts.filter(F.length("data") >= search.min_length)
    annotated_texts = texts.join(
        store(_find_unique_anchors(texts, search), "lone-anchors"), _OWNER_KEY, "left"
    )
    fragments = store(
        annotated_texts.mapInArrow(
            partial(_extract_fragments, search), _FRAGMENT_SCHEMA
        ),
        "fragments",
    )

    distinct = fragments.groupBy("bucket", "lead", "data").agg(
        F.sum("times").alias("copies")
    )
    distinct = store(distinct, "distinct-fragments").select(
        "*", *_fragment_key(), lit(0).alias("start")
    )
    unsplit, *subfragments = _split_oversized_buckets(distinct, search)
    repeats = store(
        _find_bucket_repeats(union_all([unsplit, *subfragments]), search), "repeats"
    )
    if subfragments:
        repeats = repeats.unionByName(_map_to_owners(repeats, union_all(subfragments)))
    period = F.length("data") - search.min_length + 1
    if search.nested:
        starts = sequence(
            "start", col("start") + (col("times") - 1) * period, period.cast("long")
        )
        return _map_to_owners(repeats, fragments.withColumn("start", explode(starts)))
    # A fragment with consecutive copies is itself a repeat, so extend the repeat to cover the whole run.
    return _map_to_owners(repeats, fragments, extension=(col("times") - 1) * period)


def _find_anchors(data: bytes, search: _SearchSettings) -> np.ndarray:
    """Return the start, end, anchor position, anchor hash and run length of each fragment in a text."""
    chunk_anchors = []
    for offset in range(0, len(data) - search.min_length + 1, _CHUNK_WINDOWS):
        chunk = np.frombuffer(
            data[offset : offset + _CHUNK_WINDOWS + search.min_length - 1], np.uint8
        )
        hashes = rolling_hashes(chunk, search.anchor_length).view(np.int64)
        # Pack the position into the low 32 bits so one rolling minimum gives the lowest hash and its first position.
        minimizers = rolling_min(
            hashes & (-1 << 32) | np.arange(len(hashes)), search.anchor_places
        )
        windows = find_run_starts(minimizers)
        positions = minimizers[windows] & 0xFFFFFFFF
        chunk_anchors.append((offset + windows, offset + positions, hashes[positions]))
    windows, positions, hashes = map(np.concatenate, zip(*chunk_anchors))
    first = find_run_starts(positions)
    ends = np.append(windows[first[1:]] + search.min_length - 1, len(data))
    return _collapse_runs(
        data,
        np.stack(
            [windows[first], ends, positions[first], hashes[first], np.ones_like(ends)]
        ),
    )


def _collapse_runs(data: bytes, fragments: np.ndarray) -> np.ndarray:
    """Run-length encode consecutive identical fragments, keeping the first of each run and its count."""
    (starts, ends, _, hashes, run_lengths), byte_values = fragments, np.frombuffer(
        data, np.uint8
    )
    matches_next = np.append(
        (np.diff(hashes) == 0) & (np.diff(ends - starts) == 0), False
    )
    for first, last in np.flatnonzero(np.diff(matches_next, prepend=False)).reshape(
        -1, 2
    ):
        region = byte_values[starts[first] : ends[last]]
        period = starts[first + 1] - starts[first]
        periodic_end = starts[first + 1] + np.argmax(
            np.append(region[period:] != region[:-period], True)
        )
        n_duplicates = np.searchsorted(
            ends[first + 1 : last + 1], periodic_end, "right"
        )
        run_lengths[first], run_lengths[first + 1 : first + 1 + n_duplicates] = (
            1 + n_duplicates,
            0,
        )
    return fragments[:, run_lengths > 0]


def _find_unique_anchors(texts: DataFrame, search: _SearchSettings) -> DataFrame:
    """Return, for each document, the indices of the fragments whose anchor is unique in the corpus.

    Finding unique anchors rather than shared ones needs one aggregation and no join on anchors,
    so even a passage that occurs in a third of all documents shuffles only one row per task.
    """
    hashes = map_texts(
        lambda batch: [_find_anchors(data, search)[3] for data in batch],
        "array<long>",
        "data",
    )
    anchors = texts.select(*_OWNER_KEY, hashes.alias("hashes"))
    anchors = anchors.select(
        *_OWNER_KEY, posexplode("hashes").alias("number", "anchor")
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("count"),
        *(F.min(name).alias(name) for name in (*_OWNER_KEY, "number")),
    )
    unique_anchors = anchor_counts.filter(col("count") == 1).repartition(*_OWNER_KEY)
    return unique_anchors.groupBy(*_OWNER_KEY).agg(collect_list("number").alias("lone"))


def _extract_fragments(
    search: _SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments that may contain a repeat. ``lead`` is the anchor's offset within its fragment.

    Rows with the same id and text share an owner key, and two copies are enough to detect all their
    repeats. Each task processes only the first two, so heavily duplicated rows do not become a hot key
    downstream. Every copy still receives the resulting spans.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [*_OWNER_KEY, "start", "bucket", "lead", "data", "times"]
        return pa.record_batch([pa.array(values) for values in zip(*rows)], names)

    rows, owner_counts = [], Counter()
    for batch in batches:
        for owner_high, owner_low, data, unique_indices in zip(
            *(array.to_pylist() for array in batch.columns)
        ):
            owner_counts[owner_high, owner_low] += 1
            if owner_counts[owner_high, owner_low] > 2:
                continue
            fragments = _find_anchors(data, search).T
            unique_indices = np.array(unique_indices or [], np.int64)
            candidates = np.delete(
                fragments, unique_indices[fragments[unique_indices, -1] == 1], axis=0
            )
            for start, end, anchor_pos, bucket, run_length in map(
                np.ndarray.tolist, candidates
            ):
                rows.append(
                    (
                        owner_high,
                        owner_low,
                        start,
                        bucket,
                        anchor_pos - start,
                        data[start:end],
                        run_length,
                    )
                )
                if len(rows) == _BATCH_FRAGMENTS:
                    yield to_record_batch(rows)
                    rows = []
    if rows:
        yield to_record_batch(rows)


def _split_oversized_buckets(
    fragments: DataFrame, search: _SearchSettings
) -> Iterator[DataFrame]:
    """Yield the fragments in buckets within the size limit, then progressively shorter subfragments of the rest."""
    # An approximate count is enough: it only affects how a bucket is scanned, and is deterministic across retries.
    is_oversized = approx_count_distinct("data", rsd=0.15) > search.max_bucket_fragments
    band_width = search.anchor_places
    while band_width > 1:
        within_limit, oversized = split_skewed_keys(fragments, "bucket", is_oversized)
        if oversized is None:
            break
        yield within_limit
        band_width = math.ceil(band_width / _SPLIT_FACTOR)
        fragments = store(
            _split_by_anchor_distance(oversized, band_width, search), "pieces"
        )
    yield fragments


def _split_by_anchor_distance(
    fragments: DataFrame, band_width: int, search: _SearchSettings
) -> DataFrame:
    """Rebucket windows by their distance from the anchor, in bands of ``band_width`` consecutive distances.

    All windows in a band contain the same long substring around the anchor, which is added to the bucket
    key. With a band width of 1 that substring is the whole window, so no bucket can remain oversized.
    """
    anchor_offset = col("lead")
    last_window = F.length("data") - search.min_length
    bands = sequence(
        floor((anchor_offset - last_window) / band_width),
        floor(anchor_offset / band_width),
    )
    band_end = anchor_offset - col("group") * band_width
    first_start = greatest(band_end - band_width + 1, lit(0))
    last_start = least(band_end, last_window)
    shared_substring = substring(
        "data", band_end + 1, lit(search.min_length - band_width + 1)
    )
    return fragments.withColumn("group", explode(bands)).select(
        *_OWNER_KEY,
        (col("start") + first_start).alias("start"),
        xxhash64("bucket", "group", shared_substring).alias("bucket"),
        (anchor_offset - first_start).alias("lead"),
        substring(
            "data", first_start + 1, last_start - first_start + search.min_length
        ).alias("data"),
        "copies",
    )


def _find_bucket_repeats(fragments: DataFrame, search: _SearchSettings) -> DataFrame:
    """Find the repeats in every bucket, with offsets relative to the distinct fragment that contains them."""
    distinct = fragments.groupBy("bucket", "data").agg(F.sum("copies").alias("copies"))
    members = collect_list(struct(*_fragment_key(), "data", "copies")).alias("members")
    buckets = distinct.repartition("bucket").groupBy("bucket").agg(members)
    return buckets.select("members").mapInArrow(
        partial(_scan_buckets, search), _REPEAT_SCHEMA
    )


def _scan_buckets(
    search: _SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and scan one suffix array for each block of whole buckets."""
    for batch in batches:
        buckets = batch["members"]
        for block in iter_batch_slices(
            buckets.value_lengths().to_numpy(), _BLOCK_FRAGMENTS
        ):
            owner_high, owner_low, data, copies = buckets[block].flatten().flatten()
            strings = data.to_pylist()
            repeats = maximal_repeats(
                strings, copies.to_numpy(), search.min_length, search.nested
            )
            repeat_ids = [
                hashlib.blake2b(
                    strings[i][start : start + length], digest_size=16
                ).digest()
                for i, start, length in zip(*(values.tolist() for values in repeats))
            ]
            owner_keys = [
                owner_high.take(repeats.string),
                owner_low.take(repeats.string),
            ]
            yield pa.record_batch(
                [
                    *owner_keys,
                    pa.array(repeats.start),
                    pa.array(repeats.length),
                    pa.array(repeat_ids, pa.binary()),
                ],
                [*_OWNER_KEY, "start", "length", "repeat_id"],
            )


def _map_to_owners(
    repeats: DataFrame, fragments: DataFrame, extension: Column | int = 0
) -> DataFrame:
    """Map repeats in distinct fragments to offsets in the owner of each copy, adding ``extension`` to their length."""
    location = struct(*_OWNER_KEY, "start", lit(extension).alias("extension"))
    occurrences = fragments.select(*_fragment_key(), location.alias("place"))
    return occurrences.join(repeats, _OWNER_KEY).select(
        *(f"place.{name}" for name in _OWNER_KEY),
        (col("place.start") + col("start")).alias("start"),
        (col("place.extension") + col("length")).alias("length"),
        "repeat_id",
    )


def _merge_across_fragments(repeats: DataFrame) -> DataFrame:
    """Merge overlapping repeats whose occurrences are identical up to a constant offset."""
    repeats = store(repeats.distinct(), "occurrences")
    min_starts = store(
        repeats.groupBy("repeat_id").agg(F.min("start").alias("first")),
        "first-occurrences",
    )
    hashed = repeats.join(min_starts, "repeat_id").select(
        "repeat_id",
        "length",
        col("first").alias("start"),
        *_content_key(*_OWNER_KEY, col("start") - col("first")),
    )
    # Use the hash of the whole occurrence pattern as the owner key, so only repeats with the same pattern merge.
    patterns = hashed.groupBy("repeat_id", "length", "start").agg(
        *(bit_xor(name).alias(name) for name in _OWNER_KEY)
    )
    merged = _merge_overlaps(patterns).select(
        "repeat_id", (col("end") - col("start")).alias("length")
    )
    return repeats.drop("length").join(store(merged, "joined-repeats"), "repeat_id")


def _merge_overlaps(repeats: DataFrame) -> DataFrame:
    """Merge each owner's overlapping or adjacent repeats into (``start``, ``end``) spans with the first repeat's id."""
    owner_window = Window.partitionBy(*_OWNER_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_id = min_by("repeat_id", "start")
    return (
        repeats.withColumn("end", col("start") + col("length"))
        .withColumn("opens", col("start") > max_previous_end)
        .withColumn("run", count_if("opens").over(owner_window))
        .groupBy(*_OWNER_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            first_id.alias("repeat_id"),
        )
    )
