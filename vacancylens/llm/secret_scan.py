"""Find and redact credentials.

High-recall patterns generate candidates, and a random forest filters out false positives. MLlib trains
the forest on labelled findings. Its trees are then broadcast as plain arrays, so each document is
scanned, classified and redacted in one task, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, xxhash64

from vacancylens.llm.forests import Forest, export_forest
from vacancylens.llm.secret_candidates import extract_features, find_candidates
from vacancylens.llm.secret_examples import generate_synthetic_findings
from vacancylens.llm.tasks import Edit, broadcast, edit_texts, map_texts

THRESHOLD = 0.5
MAX_FINDINGS = 100_000
SYNTHETIC_FINDINGS = 6000
REDACTED = "[SECRET]"

_CANDIDATE_BATCH_SIZE = 4096
_CANDIDATES_SCHEMA = "array<struct<start long, end long, rule string, probability double, is_secret boolean>>"


def featurize_findings(
    findings: DataFrame, max_findings: int = MAX_FINDINGS
) -> DataFrame:
    """Return ``features`` and ``label`` for at most ``max_findings`` labelled findings, sampled by hash.

    ``findings`` has ``text``, ``path``, ``start``, ``end`` (code points) and ``is_secret``. Rows
    with a null label or an empty or out-of-bounds span are dropped.
    """
    start, end = col("start"), col("end")
    labelled = findings.select(
        "text", "path", "start", "end", col("is_secret").cast("double").alias("label")
    )
    labelled = labelled.filter(
        col("label").isNotNull()
        & (start >= 0)
        & (start < end)
        & (end <= length("text"))
    )
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)

    def featurize_batch(texts: list[bytes], *columns: list) -> list[list[float]]:
        return [
            [*map(float, extract_features(data.decode(errors="replace"), *args))]
            for data, *args in zip(texts, *columns)
        ]

    features = map_texts(
        featurize_batch, "array<double>", "text", col("path"), start, end
    )
    return sample.select(array_to_vector(features).alias("features"), "label")


def fit_classifier(
    examples: DataFrame, num_trees: int = 40, max_depth: int = 10
) -> RandomForestClassificationModel:
    """Train a random forest on the output of ``featurize_findings``. Raise ``ValueError`` if it is empty."""
    examples = examples.persist()
    try:
        if examples.isEmpty():
            raise ValueError("there is no labelled finding to learn from")
        return RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        ).fit(examples)
    finally:
        examples.unpersist()


def train_forest(findings: DataFrame, max_findings: int = MAX_FINDINGS) -> Forest:
    """Train and export a forest from labelled findings. See ``featurize_findings`` for the input schema."""
    return export_forest(
        findings.sparkSession,
        fit_classifier(featurize_findings(findings, max_findings)),
    )


def train_default_forest(spark: SparkSession) -> Forest:
    """Train a forest on synthetic findings, for use when no reviewed findings are available."""
    return train_forest(generate_synthetic_findings(spark, SYNTHETIC_FINDINGS))


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
    path: str | None = None,
    output_col: str = "secrets",
) -> DataFrame:
    """Add ``output_col`` with each candidate's ``start``, ``end``, ``rule``, ``probability`` and ``is_secret``.

    Candidates are in text order and may overlap. Offsets are in code points, and the threshold is
    inclusive. ``path`` names the column with the file's path or origin; a null path is treated as
    neutral. Null and empty texts have no candidates.
    """
    forest_bc = broadcast(docs.sparkSession, forest)

    def scan_batch(
        texts: Sequence[bytes], paths: Sequence[str | None]
    ) -> list[list[tuple]]:
        return [
            list(_classify_candidates(data, p, forest_bc.value, threshold))
            for data, p in zip(texts, paths)
        ]

    return docs.withColumn(
        output_col,
        map_texts(scan_batch, _CANDIDATES_SCHEMA, text_col, _path_column(path)),
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Replace each secret with ``[SECRET]``, merging overlapping spans.

    Texts without secrets, including nulls, are returned unchanged.
    """
    forest_bc = broadcast(docs.sparkSession, forest)

    def build_batch_edits(
        texts: Sequence[bytes], paths: Sequence[str | None]
    ) -> list[list[Edit]]:
        return [
            _build_redactions(_classify_candidates(data, p, forest_bc.value, threshold))
            for data, p in zip(texts, paths)
        ]

    return docs.withColumn(
        text_col, edit_texts(build_batch_edits, text_col, _path_column(path))
    )


def _build_redactions(classified_candidates: Iterator[tuple]) -> list[Edit]:
    edits = []
    for start, end, *_, is_secret in classified_candidates:
        if is_secret and edits and start < edits[-1][1]:
            edits[-1] = edits[-1][0], max(end, edits[-1][1]), REDACTED
        elif is_secret:
            edits.append((start, end, REDACTED))
    return edits


def _path_column(name: str | None) -> Column:
    return (col(name) if name else lit(None)).cast("string")


def _classify_candidates(
    data: bytes, path: str | None, forest: Forest, threshold: float
) -> Iterator[tuple]:
    text = data.decode(errors="replace")
    for candidates in batched(find_candidates(text), _CANDIDATE_BATCH_SIZE):
        features = np.array(
            [extract_features(text, path, start, end) for start, end, _ in candidates]
        )
        for candidate, probability in zip(
            candidates, forest.probabilities(features).tolist()
        ):
            yield *candidate, probability, probability >= threshold
