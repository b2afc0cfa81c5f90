"""Match all vocabulary phrases against a text in a single pass.

Spark has no multi-pattern string search: chained ``contains`` calls scan each text once per
phrase. An Aho-Corasick automaton scans it once regardless of vocabulary size, which outweighs
the Arrow serialization overhead.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from vacancylens.functions.values import ColumnOrName, to_column
from vacancylens.schemas import STRING_ARRAY, build_struct
from vacancylens.vocabulary import Phrase


def match_phrases(text: ColumnOrName, **vocabularies: Iterable[Phrase]) -> Column:
    """Return a struct with one field per vocabulary, holding the sorted labels of the matched phrases.

    The text is lowercased and consecutive whitespace is collapsed to one space. Null text yields no
    labels, and an empty phrase matches nothing.
    """
    vocabulary_names = list(vocabularies)
    rules_by_phrase = defaultdict(list)
    for name, phrases in vocabularies.items():
        for entry in phrases:
            rules_by_phrase[entry.phrase].append((name, entry.label, entry.whole_word))

    # The UDF is self-contained, so this package need not be installed on executors.
    @arrow_udf(build_struct(**dict.fromkeys(vocabulary_names, STRING_ARRAY)))
    def find_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase, rules in rules_by_phrase.items():
            automaton.add_word(phrase, (len(phrase), rules))
        automaton.make_automaton()
        has_word_char = re.compile(r"\w").search

        def match_text(raw: bytes | None) -> dict[str, list[str]]:
            matched_labels = {name: set() for name in vocabulary_names}
            if raw and len(automaton):
                # Padding preserves leading and trailing whitespace and keeps word boundary checks in range.
                padded = " ".join(f"\0{raw.decode(errors='replace').lower()}\0".split())
                for end, (length, rules) in automaton.iter(padded, 1, len(padded) - 1):
                    for name, label, whole_word in rules:
                        if not (
                            whole_word
                            and has_word_char(padded[end - length] + padded[end + 1])
                        ):
                            matched_labels[name].add(label)
            return {name: sorted(labels) for name, labels in matched_labels.items()}

        result_type = pa.struct(
            [(name, pa.list_(pa.string())) for name in vocabulary_names]
        )
        for batch in batches:
            yield pa.array([match_text(raw) for raw in batch.to_pylist()], result_type)

    return find_labels(to_column(text).cast("binary"))
