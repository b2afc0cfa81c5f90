"""Candidate secret detection and feature extraction for filtering out false positives."""

import math
import re
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

# Key prefixes of widely used services.
KEY_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Context keywords that indicate a password, any credential, or a non-secret random string.
PASSWORD_WORDS = frozenset("pass passphrase passwd password pwd".split())
SECRET_WORDS = PASSWORD_WORDS.union(
    "apikey auth authorization bearer credential credentials key secret token".split()
)
HARMLESS_WORDS = frozenset("""
    build checksum commit digest etag fingerprint guid hash id integrity md public request revision sha trace uuid
""".split())

# Path keywords that suggest live configuration, and those that suggest samples or checksums.
SETTINGS_PATH_WORDS = frozenset(
    "conf config credentials deploy env ini prod secrets settings".split()
)
SAMPLE_PATH_WORDS = frozenset(
    "changelog doc docs example examples fixtures lock readme sum test tests".split()
)

# Common words in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth build cache change class client config connection content context
    controller data database default demo dummy enter env environ error event example factory fake false file get goes
    handler here host index input insert item key list local manager message model module name none null object
    option output pass password path placeholder private process project provider public redacted replace request
    required resource response sample secret server service session settings source storage string system table
    test text the this token true type update user value version window with your
""".split()

_CONTEXT_WORDS = 4
_CONTEXT_CHARACTERS = 60

_KEY_LINE = r"-{{4,5}} ?{} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)? ?-{{4,5}}"
_TERMINATED_KEY_BODY = (
    rf"(?:[^-]++|-(?!-{{3,4}} ?(?:BEGIN|END) ))*+{_KEY_LINE.format('END')}"
)
_LINE_BREAK = r"[ \t]*+(?:[\r\n]|\\++[rn])++[ \t]*+"
# Match the headers and base64 lines of a truncated key.
_UNTERMINATED_KEY_BODY = (
    rf"(?:{_LINE_BREAK}[A-Za-z-]++: [^\n\\]*+)*+(?:(?:{_LINE_BREAK}| )?[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:{_LINE_BREAK}[A-Za-z0-9+/=]++(?! ))?"
)
_ASSIGNMENT = r"[=:]={0,2}+(?!//)>?+[ \t]*+"
_QUOTED = "|".join(
    rf"{quote}{{1,3}}+(?=((?:[^{quote}\\\n]++|\\.)++){quote})" for quote in "\"'`"
)
# Check the last two letters first to reject most words before trying the full keywords.
_AFTER_SECRET_WORD = "(?i:(?<=(?:{}) )(?:{}))".format(
    "|".join(sorted({word[-2:] for word in SECRET_WORDS})),
    "|".join(f"(?<={word} )" for word in sorted(SECRET_WORDS)),
)
# Punctuation is part of an unquoted value unless it is trailing or followed by another setting.
_DELIMITERS = re.escape("\"'`,;&?)]}")
_UNQUOTED = (
    rf"(?:[^\s{_DELIMITERS}]++|[{_DELIMITERS}]++(?=\S)(?![\w.-]++(?: \w++)?=))++"
)

# The candidate is the last matched group. If candidates share a start offset, the first rule takes precedence.
_RULES = {
    "private_key": re.compile(
        f"({_KEY_LINE.format('BEGIN')}(?:{_TERMINATED_KEY_BODY}|{_UNTERMINATED_KEY_BODY}))"
    ),
    "url_password": re.compile(r"://[^\s:/@]*+:([^\s/]+)@"),
    "quoted_value": re.compile(
        rf'{_ASSIGNMENT}(?!""[^"]|\'\'[^\'])(?:{_QUOTED}|\\"(?=([^"\n]+)\\"))'
    ),
    "element_value": re.compile(r">([^<>\s]++)</"),
    "bare_value": re.compile(rf"""{_ASSIGNMENT}\\?["'`]*+({_UNQUOTED})"""),
    "announced_value": re.compile(
        rf""" {_AFTER_SECRET_WORD}(?:is )?+["'`]*+({_UNQUOTED})"""
    ),
    "random_token": re.compile(
        r"([A-Za-z0-9_+/-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+)*+={0,2})"
    ),
}
# These rules match without an assignment, so plain words are excluded from their candidates.
_PROSE_RULES = ("announced_value", "random_token")
_IRREGULAR = re.compile(r"[0-9]|[a-z][A-Z]|^AKIA")
_CLAUSE_END = re.compile(r"[\n,;&]")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DICTIONARY_WORD = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))


class Features(NamedTuple):
    length: float
    entropy: float
    class_changes: float
    predictable_steps: float
    digit_share: float
    upper_share: float
    symbol_share: float
    space_share: float
    is_quoted: float
    is_hex: float
    has_key_prefix: float
    dictionary_coverage: float
    in_url: float
    settings_path: float
    sample_path: float
    password_word_before: float
    secret_word_before: float
    harmless_word_before: float
    nearer_word_before: float
    secret_word_after: float


def find_candidates(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, rule)`` in text order. The rules favour recall and set no minimum length for values.

    A key block extends to its END line and a quoted value to its closing quote. Either may contain nested
    candidates, such as the password in a connection string, but a prefix of a candidate is not reported.
    """
    candidates_by_start = {}
    for rule, pattern in _RULES.items():
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex)
            if rule not in _PROSE_RULES or _IRREGULAR.search(match[1]):
                candidates_by_start.setdefault(start, (start, end, rule))
    return sorted(candidates_by_start.values())


def extract_features(text: str, path: str | None, start: int, end: int) -> Features:
    """Compute features for the non-empty candidate ``text[start:end]`` in the file at ``path``."""
    value = text[start:end]
    classes = [
        (
            "9"
            if c.isdigit()
            else "A" if c.isupper() else "a" if c.isalpha() or c == " " else "-"
        )
        for c in value
    ]
    before = _split_words(
        _CLAUSE_END.split(text[max(0, start - _CONTEXT_CHARACTERS) : start].rstrip())[
            -1
        ]
    )[::-1]
    after = _split_words(text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0])
    path_words = set(_split_words(path or ""))
    length = len(value)
    return Features(
        length=length,
        entropy=-sum(
            n / length * math.log2(n / length) for n in Counter(value).values()
        ),
        class_changes=sum(a != b for a, b in pairwise(classes)) / length,
        predictable_steps=sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value))
        / length,
        digit_share=classes.count("9") / length,
        upper_share=classes.count("A") / length,
        symbol_share=classes.count("-") / length,
        space_share=value.count(" ") / length,
        is_quoted=text[start - 1 : start] in ('"', "'", "`"),
        is_hex=bool(re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)),
        has_key_prefix=value.startswith(KEY_PREFIXES),
        dictionary_coverage=sum(map(len, _DICTIONARY_WORD.findall(value.lower())))
        / length,
        in_url=text[start - 1 : start] + text[end : end + 1] == ":@",
        settings_path=bool(path_words & SETTINGS_PATH_WORDS),
        sample_path=bool(path_words & SAMPLE_PATH_WORDS),
        password_word_before=_proximity_score(before, PASSWORD_WORDS),
        secret_word_before=_proximity_score(before, SECRET_WORDS),
        harmless_word_before=_proximity_score(before, HARMLESS_WORDS),
        nearer_word_before=_proximity_score(before, SECRET_WORDS)
        - _proximity_score(before, HARMLESS_WORDS),
        secret_word_after=_proximity_score(after, SECRET_WORDS),
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _proximity_score(context: list[str], keywords: frozenset[str]) -> float:
    """Return the reciprocal rank of the nearest keyword in the context window, or 0 if there is none."""
    return next(
        (
            1 / rank
            for rank, word in enumerate(context[:_CONTEXT_WORDS], 1)
            if word in keywords
        ),
        0.0,
    )
