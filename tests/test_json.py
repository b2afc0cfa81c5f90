"""Fuzz tests comparing the JSON parsers with Python's json module on thousands of mutated documents."""

import json
import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructType

from tests.helpers import evaluate_expression
from vacancylens import schemas
from vacancylens.functions.documents import parse_leniently, parse_typed

BODY = r"""{"ergebnisliste": [
    {"firma": "a\"firma\":1", "x": {"ort": 5}, "stellenlokationen": [{"adresse": {"plz": "1", "ort": null}}]},
    null, {"firma" : ":", "homeofficemoeglich": true, "veroeffentlichungszeitraum": {"von": "x"}}], "n": 1.5}"""
SNAPSHOT = r'{"metadata": {"x": [1]}, "jobs": [{"link": "a", "y": {"jobs": 5}}, null, {"link" : "\"jobs\":1"}]}'
MUTATION_TOKENS = [
    *'"{}[],:5\\',
    "null",
    "true",
    '""',
    "{}",
    "[]",
    '"firma"',
    '"jobs"',
    '"link"',
    '"firma":7,',
    '"jobs":3,',
]


def generate_mutations(document: str) -> set[str]:
    rng, mutations = random.Random(0), set()
    for _ in range(8000):
        tokens = re.findall(r'"(?:[^"\\]|\\.)*"|\w+|\s+|.', document)
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.choice([0, 1, 1, 3])] = rng.sample(
            MUTATION_TOKENS, rng.choice([0, 1, 1, 2])
        )
        mutations.add("".join(tokens))
    return mutations


def reference_parse_object(text: str) -> tuple | None:
    """Parse a JSON object into nested tuples of key-value pairs, keeping duplicate keys. Return None for other input."""
    try:
        value = json.loads(text, object_pairs_hook=tuple)
    except ValueError:
        return None
    return value if isinstance(value, tuple) else None


def has_type(value, data_type: DataType) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, tuple) and all(
            has_type(v, data_type[k].dataType) for k, v in value if k in data_type.names
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            has_type(element, data_type.elementType) for element in value
        )
    return isinstance(value, str if data_type == schemas.STRING else bool)


def test_parse_typed_accepts_exactly_the_bodies_matching_the_schema(spark):
    def expected_companies(text: str) -> list | None:
        body = reference_parse_object(text)
        if body is None or not has_type(body, schemas.SEARCH_BODY):
            return None
        return [
            dict(listing or ()).get("firma")
            for listing in dict(body).get("ergebnisliste") or []
        ]

    parsed = evaluate_expression(
        spark, parse_typed("text", schemas.SEARCH_BODY), generate_mutations(BODY)
    )
    actual = {
        text: body and [row and row.firma for row in body.ergebnisliste or []]
        for text, body in parsed.items()
    }
    assert (
        actual == {text: expected_companies(text) for text in parsed}
        and sum(map(bool, parsed.values())) > 100
    )


def test_parse_leniently_accepts_exactly_the_well_formed_objects(spark):
    def expected_link_flags(text: str) -> list[bool] | None:
        if (document := reference_parse_object(text)) is None:
            return None
        jobs = dict(document).get("jobs")
        jobs = jobs if isinstance(jobs, list) else []
        return [
            isinstance(job, tuple) and dict(job).get("link") is not None for job in jobs
        ]

    parsed = evaluate_expression(
        spark,
        parse_leniently("text", schemas.SNAPSHOT_DOCUMENT),
        generate_mutations(SNAPSHOT),
    )
    actual = {
        text: doc and [(job and job.link) is not None for job in doc.jobs or []]
        for text, doc in parsed.items()
    }
    assert (
        actual == {text: expected_link_flags(text) for text in parsed}
        and sum(map(bool, parsed.values())) > 100
    )


def test_deeply_nested_document_raises_instead_of_being_treated_as_corrupt(spark):
    nested_json = '{"jobs": [{"title": %s}]}' % ("[" * 1100 + "]" * 1100)
    with pytest.raises(PySparkException, match="nested too deeply"):
        evaluate_expression(
            spark,
            parse_leniently(col("text"), schemas.SNAPSHOT_DOCUMENT),
            [nested_json],
        )
