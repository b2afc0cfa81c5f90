"""Synthetic labelled findings for training until reviewed findings are available. All credentials are fake."""

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vacancylens.llm.invented import SyntheticTextGenerator
from vacancylens.llm.secret_candidates import (
    DICTIONARY,
    HARMLESS_WORDS,
    KEY_PREFIXES,
    PASSWORD_WORDS,
    SECRET_WORDS,
)

_BASE62 = string.ascii_letters + string.digits
_SETTINGS_PATHS = (".env", "config/prod.yml", "deploy/secrets.json", "app/settings.py")
_SAMPLE_PATHS = (
    "docs/setup.md",
    "tests/fixtures/client.py",
    "package-lock.json",
    "go.sum",
    "README",
)
_OTHER_PATHS = (None, "src/main.py", "forum", "blog/post.html")


def generate_synthetic_findings(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text``, ``path``, ``start``, ``end`` and ``is_secret``, about half of them positive."""
    gen, rows = SyntheticTextGenerator(seed), []
    for _ in range(count):
        is_secret = gen.random() < 0.5
        (prefix, suffix), value, paths = (
            _fake_secret(gen) if is_secret else _fake_hard_negative(gen)
        )
        prefix = f"{gen.prose(0, 5)}{gen.pick(' ', ' ', chr(10))}{prefix}"
        text = f"{prefix}{value}{suffix} {gen.prose(0, 5)}"
        path = gen.choice(paths)
        rows.append(
            {
                "text": text,
                "path": path,
                "start": len(prefix),
                "end": len(prefix + value),
                "is_secret": is_secret,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _fake_secret(gen: SyntheticTextGenerator) -> tuple[tuple[str, str], str, tuple]:
    all_paths = _SETTINGS_PATHS + _SAMPLE_PATHS + _OTHER_PATHS * 2
    private_key = _fake_private_key(gen)
    service_key = gen.choice(KEY_PREFIXES[1:]) + gen.code(
        gen.pick(_BASE62, _BASE62[26:]), 16, 60
    )
    password = gen.pick(
        gen.code(_BASE62 + "!#$%*&;,", 8, 24),
        gen.code(_BASE62, 3, 5)
        + gen.code(string.digits + "!#$%*&;", 1, 2)
        + gen.code(_BASE62, 1),
        gen.pick(gen.word(), gen.word().title()) + gen.digits(1, 4) + gen.pick("", "!"),
    )
    words = " ".join(gen.word() + gen.word() for _ in range(4))
    weak_password = gen.pick(
        gen.word() + gen.word(), gen.code(string.ascii_lowercase + "@$!", 3, 9)
    )
    passphrase = gen.pick(words, f"{password} {gen.code(_BASE62, 6)}")
    options = [
        (_keyword_context(gen, SECRET_WORDS), _random_string(gen), all_paths),
        (
            _keyword_context(gen, SECRET_WORDS),
            gen.pick(password, password, password, service_key),
            all_paths,
        ),
        (
            _keyword_context(gen, PASSWORD_WORDS, quotes="\"'"),
            gen.pick(passphrase, weak_password, weak_password),
            all_paths,
        ),
        (
            _keyword_context(gen, frozenset(DICTIONARY) | HARMLESS_WORDS),
            gen.pick(service_key, private_key),
            all_paths,
        ),
        (("", ""), gen.pick(service_key, service_key, private_key), all_paths),
        (_url_context(gen), password, all_paths),
        (
            _keyword_context(gen, frozenset([gen.word()])),
            _random_string(gen),
            _SETTINGS_PATHS,
        ),
    ]
    return gen.choices(options, [6, 8, 4, 2, 3, 2, 1])[0]


def _fake_private_key(gen: SyntheticTextGenerator) -> str:
    label = gen.pick(
        "PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY", "PGP PRIVATE KEY BLOCK"
    )
    headers = gen.choice(
        [[], [], [f"{gen.word().title()}: {gen.hex(4, 32).upper()}", ""]]
    )
    body = [gen.code(_BASE62 + "+/", 64) for _ in range(gen.choice([1, 3, 6, 25]))]
    return gen.pick("\n", "\\n").join(
        [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
    )


def _fake_hard_negative(
    gen: SyntheticTextGenerator,
) -> tuple[tuple[str, str], str, tuple]:
    non_settings_paths = _SAMPLE_PATHS + _OTHER_PATHS * 2
    all_paths = _SETTINGS_PATHS + non_settings_paths
    words = gen.sample(DICTIONARY, gen.randint(2, 5))
    placeholder = gen.pick(
        "_".join(words).upper(),
        "-".join(words),
        "".join(words),
        "".join(map(str.title, words)) + gen.digits(0, 2),
        f"${{{'_'.join(words).upper()}}}",
        f"{'.'.join(words)}()",
        gen.pick("", *KEY_PREFIXES[1:])
        + gen.pick("x", "X", "0", "*") * gen.randint(16, 40),
        (gen.pick("1234567890", "abcdef0123456789") * 4)[: gen.randint(10, 40)],
    )
    benign_value = gen.pick(
        "-".join(gen.hex(size) for size in (8, 4, 4, 4, 12)),
        "/".join(gen.word() + gen.digits(0, 1) for _ in range(5)),
        gen.fill(
            "20##-0#-1#T##:##:##Z",
            "##.###.#.##:####",
            "################",
            "#.##.#-beta",
        ),
        f"{gen.word()}.{gen.digits(2)}@{gen.word()}.org",
        gen.word() + gen.word() + gen.word(),
        gen.pick(gen.word(), gen.word().title())
        + gen.pick("", ".", "!!", gen.digits(1, 2)),
        gen.pick(
            gen.digits(1, 6), gen.hex(1, 7), f"+{gen.digits(1, 2)}", gen.prose(2, 9)
        ),
    )
    setting = gen.pick(
        *words, words[0].title(), " ".join(words).capitalize(), gen.digits(1, 3), *"-*?"
    )
    unquoted = gen.pick(
        gen.prose(1, 1).strip(), gen.word(), gen.fill("##%", "#.#", f"{gen.word()}[#")
    )
    options = [
        (_keyword_context(gen, HARMLESS_WORDS), _random_string(gen), all_paths),
        (
            _keyword_context(gen, SECRET_WORDS),
            gen.pick(placeholder, placeholder, setting),
            all_paths,
        ),
        (_keyword_context(gen, SECRET_WORDS, quotes=[""]), unquoted, all_paths),
        (
            _keyword_context(gen, frozenset(DICTIONARY) - SECRET_WORDS),
            gen.pick(placeholder, benign_value),
            all_paths,
        ),
        (
            ("", ""),
            gen.pick(placeholder, benign_value, _random_string(gen)),
            non_settings_paths,
        ),
        (
            _url_context(gen),
            gen.pick("password", "pass", "secret", placeholder),
            all_paths,
        ),
        (
            _keyword_context(gen, frozenset([gen.word()])),
            gen.pick(_random_string(gen), benign_value),
            non_settings_paths,
        ),
    ]
    return gen.choices(options, [4, 8, 2, 4, 3, 1, 4])[0]


def _random_string(gen: SyntheticTextGenerator) -> str:
    hexadecimal = gen.hex(gen.choice([24, 32, 40, 64]))
    base64 = gen.code(_BASE62 + "+/", 43) + "="
    return gen.pick(
        hexadecimal, hexadecimal, hexadecimal.upper(), gen.code(_BASE62, 20, 64), base64
    )


def _keyword_context(
    gen: SyntheticTextGenerator,
    keywords: frozenset[str],
    quotes: Sequence[str] = ('"', "'", ""),
) -> tuple[str, str]:
    """Return the prefix and suffix for a value preceded by one of ``keywords``."""
    name = gen.pick("", "", f"{gen.word()}_", "api_", "client-") + gen.choice(
        sorted(keywords)
    )
    quote = gen.choice(quotes)
    return (
        gen.pick(name, name, name.upper())
        + gen.pick(" = ", "=", ": ", " ", " is ")
        + quote,
        quote,
    )


def _url_context(gen: SyntheticTextGenerator) -> tuple[str, str]:
    scheme = gen.pick("https", "postgres", "redis")
    return f"{scheme}://{gen.word()}:", f"@{gen.word()}.example/{gen.word()}"
