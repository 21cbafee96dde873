"""Credential detection using regex patterns and the characters-per-token ratio.

A BPE vocabulary has long tokens for human-written text, so words and identifiers average three or more characters
per token. It has no long tokens for random strings, which average fewer than two.
"""

import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame

from tallyroll.llm.spans import REDACTION_MARKER, Span, scan_and_redact
from tallyroll.llm.vocabularies import Ranks

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "random")

_SECRET_NAME = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(
    _SECRET_NAME + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_RUN = re.compile("[0-9a-f]{32,}")

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# The vocabulary's pre-tokenization for these characters, with run length capped because BPE merging is quadratic.
_KEY_PIECES = "[A-Za-z]{1,256}|[0-9]{1,256}|[^A-Za-z0-9]{1,256}"

# Digests and ids that look random but are not secret.
_DIGEST = re.compile(
    r"""(?:0x)?(?:[0-9a-f]{24}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
      | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}     # UUID
      | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})               # ULID
      | sha(?:1|256|384|512)-[a-z0-9+/]+                # subresource integrity
    """,
    re.IGNORECASE | re.VERBOSE,
)
_EMBEDDED_DIGEST = re.compile(
    f"(?<![a-z0-9])(?:{_DIGEST.pattern})(?![a-z0-9])", _DIGEST.flags
)
_NON_SECRET_PREFIX = re.compile(
    r"""(?:;base64,|\b(?:md5|sha-?\d+|checksum|digest|etag|h1)["' :=]+)\Z""",
    re.IGNORECASE,
)
_PREFIX_LENGTH = 16
# One component of an identifier or path: a number, or single-case or camel-case words with optional digits.
_NAME_PART = re.compile(
    r"""[0-9]*+(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]*+
      | (?:[a-z]{2,}+[0-9]*+)?(?:[A-Z]{1,5}+[a-z]{2,}+[0-9]*+|(?:As|At|By|Id|In|Is|Of|On|Or|To)(?![a-z]))++
        [A-Z]{0,4}[0-9]*+
      | [0-9]++T[0-9]++Z?
    """,
    re.VERBOSE,
)
_MAX_WORD_LENGTH = 31
_MIN_DISTINCT_CHARACTERS = 8


class SecretScanner:
    """Matches secret patterns, and flags runs of `min_length`+ key characters under `max_ratio` characters per token."""

    def __init__(self, ranks: Ranks, min_length: int = 16, max_ratio: float = 1.9):
        self._encoding = tiktoken.Encoding(
            "keys", pat_str=_KEY_PIECES, mergeable_ranks=ranks, special_tokens={}
        )
        self._candidates = re.compile(f"({_KEY_CHARACTER}{{{min_length},}})={{0,2}}")
        self._max_ratio = max_ratio
        self.hint = "|".join(
            [
                f"(?i:{_SECRET_NAME})",
                _ACCESS_KEY.pattern,
                _HEX_RUN.pattern,
                self._candidates.pattern,
            ]
        )

    def characters_per_token(self, candidate: str) -> float:
        return len(candidate) / len(self._encoding.encode_ordinary(candidate))

    def _random_strings(self, text: str) -> Iterator[Span]:
        for match in self._candidates.finditer(text):
            prefix = text[max(0, match.start() - _PREFIX_LENGTH) : match.start()]
            if (
                not _is_false_positive(match[1], prefix)
                and self.characters_per_token(match[1]) < self._max_ratio
            ):
                yield Span("random", *match.span(), False)

    def find(self, text: str) -> list[Span]:
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[1]) >= _MIN_VALUE_LENGTH
        )
        matches_by_kind = zip(
            PLAIN_KINDS,
            (assignments, _ACCESS_KEY.finditer(text), _HEX_RUN.finditer(text)),
        )
        plain_spans = [
            Span(kind, *match.span(), True)
            for kind, matches in matches_by_kind
            for match in matches
        ]
        spans, covered_until = [], 0
        for span in sorted(
            [*plain_spans, *self._random_strings(text)], key=lambda span: span.start
        ):
            if span.is_plain or span.end > covered_until:
                spans.append(span)
                covered_until = max(covered_until, span.end)
        return spans


def _is_false_positive(candidate: str, prefix: str) -> bool:
    """Check for a non-secret prefix, too few distinct characters, or an identifier made of words and digests."""
    if (
        _NON_SECRET_PREFIX.search(prefix)
        or len(set(candidate)) < _MIN_DISTINCT_CHARACTERS
    ):
        return True
    parts = re.split("[/_+-]", _EMBEDDED_DIGEST.sub("", candidate))
    return all(
        _NAME_PART.fullmatch(part) and not _is_overlong_word(part) for part in parts
    )


def _is_overlong_word(part: str) -> bool:
    return len(part) > _MAX_WORD_LENGTH and (part.islower() or part.isupper())


def find_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Add the detected `spans`, sorted by start offset and then in `KINDS` order, and the `redacted` text.

    Texts are scanned in full regardless of length. Null or empty texts have no spans and are left unchanged.
    `assign` is a value of 8 or more characters assigned to a secret-like name, `access` is a cloud access key
    and `hex` is 32 or more lowercase hex digits. `random` is any other string below the characters-per-token
    threshold that is neither a known digest format nor an identifier. Spans of different kinds may overlap.
    """
    return scan_and_redact(docs_df, scanner, text_column, marker)
