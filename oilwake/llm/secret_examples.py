"""Synthetic credentials and hard negatives, for training when no labelled findings exist yet.

All values are randomly generated; none is or was a real credential.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from oilwake.llm.secret_network import Finding
from oilwake.llm.secret_rules import Candidate, find_candidate_spans

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# Token prefixes used by well-known services.
_PREFIXES = "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ AIza hf_ npm_ xoxb- xoxp-".split()
# Config key names for secrets and for ordinary settings.
_SECRET_NAMES = """
    password passwd pwd pass passphrase db_pass secret client_secret secret_key private_key
    access_key signing_key api-key apikey key token auth auth_token credential credentials
""".split()
_NON_SECRET_NAMES = """
    id name user version build date path url file host color size order ref model title phone
    request_id commit checksum sha256 integrity etag
""".split()
_SEPARATORS = ("=", " = ", ": ", ' = "', '="', "='", '": "', ": '")
_LEETSPEAK_TABLE = str.maketrans("aoe", "@03")
_FILLER_WORDS = "the service reads its settings when it starts and writes a report on each order".split()


def generate_synthetic_findings(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[Finding]:
    """Yield labelled candidates from the output of ``generate_synthetic_snippets``."""
    for text, start, end, is_secret in generate_synthetic_snippets(words, count, seed):
        for span in find_candidate_spans(text, []):
            yield Candidate.at(
                text, span
            ), is_secret and span.start < end and span.end > start


def generate_synthetic_snippets(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(text, start, end, is_secret)`` for random values embedded among ``words``.

    About half of the values are secrets.
    """
    rng = Random(seed)
    words = [*words, *_FILLER_WORDS]
    vocabulary = [word.lower() for word in words if word.isascii() and word.isalpha()]
    for _ in range(count):
        is_secret = rng.random() < 0.5
        prefix, value, suffix = (
            _random_secret(rng, vocabulary)
            if is_secret
            else _random_non_secret(rng, vocabulary)
        )
        before, after = (
            rng.choices(words, k=rng.choice([0, 8, 8, 8])) for _ in range(2)
        )
        left_context = " ".join(before) + rng.choice("  \n") * bool(before) + prefix
        text = (
            left_context
            + value
            + suffix
            + rng.choice([" ", " ", "\n", ". "])
            + " ".join(after)
        )
        yield text, len(left_context), len(left_context) + len(value), is_secret


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_phrase(rng: Random, vocabulary: Sequence[str]) -> str:
    parts = rng.choices(vocabulary, k=rng.randint(2, 4))
    return rng.choice(["", "", "-", "-", "."]).join(parts)


def _random_assignment(
    rng: Random, names: Sequence[str], value: str
) -> tuple[str, str, str]:
    apply_case = rng.choice([str.lower, str.lower, str.upper, str.title])
    separator = rng.choice(_SEPARATORS)
    return apply_case(rng.choice(names)) + separator, value, separator[-1].strip("=: ")


def _random_secret(rng: Random, vocabulary: Sequence[str]) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a random secret."""
    alphabet = _ALPHANUMERIC + rng.choice(["", "", "+/", "-_"])
    token = rng.choice(
        [
            _random_string(rng, alphabet, 20, 64) + rng.choice(["", "", "=", "=="]),
            rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
            "eyJ"
            + ".".join(
                _random_string(rng, _ALPHANUMERIC + "-_", 16, 40) for _ in range(3)
            ),
            "ASIA"
            + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        ]
    )
    password = rng.choice(
        [
            _random_string(rng, _ALPHANUMERIC + "!#$%&*@", 8, 20),
            _random_phrase(rng, vocabulary),
            _random_phrase(rng, vocabulary).title().translate(_LEETSPEAK_TABLE)
            + str(rng.randrange(1000)),
            _random_string(
                rng, rng.choice([_HEX, string.ascii_lowercase + string.digits]), 12, 40
            ),
            "".join(rng.choices(vocabulary, k=2)).title()
            + _random_string(rng, string.digits + "!", 2, 4),
        ]
    )
    user, host = rng.choices(vocabulary, k=2)
    scheme = rng.choice(["https", "postgres", "mysql", "redis", "ftp"])
    return rng.choice(
        [
            ("", token, ""),
            (rng.choice(["Bearer ", "Basic ", "Authorization: Bearer "]), token, ""),
            _random_assignment(rng, _SECRET_NAMES, token),
            _random_assignment(rng, _SECRET_NAMES, password),
            _random_assignment(rng, _SECRET_NAMES, password),
            (f"{scheme}://{user}:", password, f"@{host}.example.com"),
        ]
    )


def _random_non_secret(rng: Random, vocabulary: Sequence[str]) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a non-secret id, number, address or placeholder."""
    parts = rng.choices(vocabulary, k=rng.randint(3, 6))
    number = _random_string(rng, string.digits, 1, 4)
    digit_groups = [
        _random_string(rng, string.digits, 1, 4) for _ in range(rng.randint(3, 6))
    ]
    value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            _random_string(rng, string.digits, 6, 20),
            rng.choice(".-/").join(digit_groups),
            f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-17T09:41:{number[:2]:0>2}Z",
            rng.choice("_-./").join([*parts, number]),
            "_".join(parts).upper(),
            parts[0] + "".join(map(str.title, parts[1:])) + rng.choice(["", number]),
            f"https://{parts[0]}.example.org/{'/'.join(parts[1:])}/{number}.html?page={number}",
            f"{''.join(parts[:3])}.{number}@mail{number[0]}.example.com",
        ]
    )
    cased_value = value.upper() if rng.random() < 0.1 else value
    placeholder = rng.choice(["*" * 8, f"${{{parts[0].upper()}_KEY}}", "YOUR_KEY_HERE"])
    phrase = rng.choice([str.lower, str.lower, str.capitalize])(
        _random_phrase(rng, vocabulary)
    )
    return rng.choices(
        [
            ("", cased_value, ""),
            _random_assignment(rng, _NON_SECRET_NAMES, value),
            _random_assignment(rng, vocabulary, value),
            _random_assignment(
                rng, _NON_SECRET_NAMES, _random_string(rng, _HEX, 7, 20)
            ),
            _random_assignment(rng, _SECRET_NAMES, placeholder),
            _random_assignment(rng, _NON_SECRET_NAMES, phrase),
            _random_assignment(rng, vocabulary, phrase),
            (f"{parts[0]}: ", phrase, ""),
            (f'{parts[0]}: "', " ".join(parts[1:]).capitalize(), '"'),
        ],
        weights=[10, 5, 2, 2, 1, 3, 2, 2, 1],
    )[0]
