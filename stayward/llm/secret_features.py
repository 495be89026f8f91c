"""Patterns for candidate credentials, and the features a classifier uses to separate them from false positives."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise
from math import log2
from zlib import crc32

import ahocorasick

CONTEXT_CHARS = 60
CONTEXT_WORDS = 3
N_HASH_BUCKETS = 16

# A candidate is a private key block, a password in a URL, the value of a credential setting, or any long run of
# key-like characters that has a digit or an inner capital. The last matched capture group holds the candidate.
CANDIDATE_PATTERN = re.compile(
    r"""
    (-----BEGIN\ [A-Z\ ]{0,20}PRIVATE\ KEY-----[A-Za-z0-9+/=\s]*+(?:-----END\ [A-Z\ ]{0,20}PRIVATE\ KEY-----)?)
    | ://[^\s:/@]{1,64}:([^\s/@]{3,}+)@
    | (?i:password|passwd|pwd|secret|token|key|auth)["']?[ \t]{0,8}[:=][ \t]{0,8}["']?([^\s"',;]{6,}+)
    | (?<![\w+/-])(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]|[A-Z]{16}))([A-Za-z0-9_+/-]{16,}+(?:\.[\w-]{16,}+)*+={0,2}+)(?![\w=:])
    """,
    re.VERBOSE,
)

# Keywords that indicate a credential, a harmless identifier or a placeholder, and keywords that classify file paths.
CREDENTIAL_WORDS = {
    "access",
    "api",
    "apikey",
    "auth",
    "bearer",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
}
IDENTIFIER_WORDS = {
    "build",
    "checksum",
    "commit",
    "digest",
    "hash",
    "id",
    "md",
    "revision",
    "sha",
    "uuid",
    "version",
}
PLACEHOLDER_WORDS = {
    "changeme",
    "dummy",
    "example",
    "fake",
    "here",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
}
BENIGN_PATH_WORDS = {
    "doc",
    "docs",
    "example",
    "examples",
    "fixtures",
    "lock",
    "readme",
    "test",
    "tests",
    "vendor",
}
CONFIG_PATH_WORDS = {
    "conf",
    "config",
    "credentials",
    "deploy",
    "env",
    "ini",
    "prod",
    "secrets",
    "settings",
    "yaml",
}

_CHAR_CLASSES = "aA0."
_TRANSITIONS = [(first, second) for first in _CHAR_CLASSES for second in _CHAR_CLASSES]


def _classify_char(character: str) -> str:
    return (
        "a"
        if character.islower()
        else "A" if character.isupper() else "0" if character.isdigit() else "."
    )


def _split_words(text: str) -> list[str]:
    return [
        word.lower()
        for word in re.findall(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*", text)
    ]


def _hash_words(words: Iterable[str]) -> list[bool]:
    buckets = {crc32(word.encode()) % N_HASH_BUCKETS for word in words}
    return [bucket in buckets for bucket in range(N_HASH_BUCKETS)]


def extract_character_features(value: str) -> list[float]:
    """Return length, entropy, and the frequencies of repeated characters, sequential characters and class transitions."""
    n = max(1, len(value))
    deltas = [ord(second) - ord(first) for first, second in pairwise(value)]
    entropy = -sum(count / n * log2(count / n) for count in Counter(value).values())
    transitions = Counter(pairwise(map(_classify_char, value)))
    frequencies = [
        count / n
        for count in (
            deltas.count(0),
            deltas.count(1),
            *(transitions[pair] for pair in _TRANSITIONS),
        )
    ]
    return [len(value), entropy, *frequencies]


def extract_context_features(before: str, after: str) -> list[float]:
    """Return keyword features for the surrounding words, and flags for whether the value is assigned or quoted."""
    words_before = _split_words(before)[-CONTEXT_WORDS:]
    words_after = _split_words(after)[:CONTEXT_WORDS]
    keyword_sets = (CREDENTIAL_WORDS, IDENTIFIER_WORDS, PLACEHOLDER_WORDS)
    keyword_flags = [
        not keywords.isdisjoint(words)
        for words in (words_before[-1:], words_before, words_after)
        for keywords in keyword_sets
    ]
    is_assigned = before.rstrip("\"' \t").endswith((":", "="))
    is_quoted = before.endswith(("'", '"'))
    return [
        *keyword_flags,
        is_assigned,
        is_quoted,
        after.startswith("@"),
        *_hash_words(words_before[-1:]),
    ]


def extract_path_features(path: str) -> list[float]:
    words = _split_words(path)
    keyword_flags = [
        not keywords.isdisjoint(words)
        for keywords in (BENIGN_PATH_WORDS, CONFIG_PATH_WORDS)
    ]
    return [path.count("/"), *keyword_flags, *_hash_words(words[-1:])]


class SecretFeatureExtractor:
    """Extract the feature vector of a candidate. ``dictionary`` lists common words, in lower case."""

    def __init__(self, dictionary: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for word in {
            *dictionary,
            *CREDENTIAL_WORDS,
            *IDENTIFIER_WORDS,
            *PLACEHOLDER_WORDS,
        }:
            if len(word) > 2 and word.isalpha():
                self._automaton.add_word(word, len(word))
        self._automaton.make_automaton()

    def coverage(self, value: str) -> float:
        """Return the fraction of the value's characters covered by dictionary words of three or more letters."""
        lowered = value.lower()
        covered = {
            index
            for end, length in self._automaton.iter(lowered)
            for index in range(end - length, end)
        }
        return len(covered) / max(1, len(lowered))

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        context_features = [
            *extract_context_features(before, after),
            *extract_path_features(path),
        ]
        return [
            *extract_character_features(value),
            self.coverage(value),
            *context_features,
        ]
