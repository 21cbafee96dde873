"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroll.llm import queries
from tallyroll.llm.disguises import HomoglyphNormalizer, TextRewrite, ascii_forms
from tallyroll.llm.personal_data import KINDS, PersonalDataScanner
from tests.comparison import get_sample_folder
from tests.llm.corpora import read_sample_column
from tests.support import collect_sorted_rows


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def passes_luhn(match: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(map(int, doubled)) % 10 == 0


RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
)
PLAIN_FRAGMENTS = [
    *"@._-+ (é1",
    "a",
    "b.c",
    "x@y.z",
    "0255.",
    "256",
    "1.2.",
    "4111 1111 1111 1111",
    "+55 5555",
    "000",
]
OBFUSCATED_FRAGMENTS = [
    " at ",
    " AT ",
    "[at]",
    " dot ",
    "(.)",
    "one",
    "two ",
    "plus ",
    "а",
    "​",
    "１",
    "a.b",
    " @ ",
]


def find_reference_matches(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def scanner() -> PersonalDataScanner:
    return PersonalDataScanner(HomoglyphNormalizer(ascii_forms()))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=14).map(
        "".join
    )
)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(
    scanner, text
):
    spans = scanner.find(text)
    assert [span[:3] for span in spans if span.is_plain] == find_reference_matches(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or pc.match_substring_regex(text, scanner.hint).as_py()


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ana [at] example [dot] org"),
        ("email", "ana(AT)example(.)org"),
        ("email", "ana dot lima at mail dot example dot org"),
        ("email", "ana AT example.org"),
        ("email", "ana.lima at example.org"),
        ("email", "ana＠ex​аmple．org"),
        ("email", "𝐚𝐧𝐚 arroba example punto org"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 １１１１ ١١١١"),
        ("card", "four one one one" + " - one one one one" * 3),
        ("phone", "plus one five five five, zero one zero, two three four five"),
        ("phone", "+49 fünf fünf fünf 01 23 45"),
        ("phone", "five five five oh one zero two three four five"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(scanner, kind, disguised):
    text = f"🚲 Two​ ｗays: {disguised}; thanks"
    assert pc.match_substring_regex(disguised, scanner.hint).as_py()
    assert [
        (span.kind, text[span.start : span.end], span.is_plain)
        for span in scanner.find(text)
    ] == [(kind, disguised, False)]


@pytest.mark.parametrize(
    "harmless",
    [
        "Read it at example.org today",
        "We meet at noon. Bring one or two",
        "They stopped at this point because of the rain",
        "Look at the dot on the map",
        "un " * 12,
        "tres " * 16,
    ],
)
def test_ordinary_text_is_not_flagged(scanner, harmless):
    assert scanner.find(harmless) == []


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a.", " at a", "one ", "+1 ", "( "])
def test_scans_repetitive_input_in_linear_time(scanner, unit):
    assert scanner.find(unit * 100_000 + "; ana@example.org")[0].kind == "email"


def test_spans_map_back_across_deletions_and_replacements():
    rewrite = TextRewrite(
        "_a[at]_b_", [(0, 1, ""), (2, 6, "@"), (6, 7, ""), (8, 9, "")]
    )
    assert rewrite.text == "a@b"
    assert [
        rewrite.source_span(*span) for span in [(0, 1), (1, 2), (2, 3), (0, 3)]
    ] == [(1, 2), (2, 6), (7, 8), (1, 8)]


def test_query_counts_and_hashes_plain_spans(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_matches(text)
        )
        return (
            doc_id,
            *map(serialized.count, KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = sorted(
        build_expected_row(*document)
        for document in read_sample_column("documents", "text", "sf0.01").items()
    )
    assert (
        collect_sorted_rows(
            queries.personal_data_spans(spark, get_sample_folder("sf0.01"))
        )
        == expected
    )
