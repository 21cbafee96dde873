"""Tests for secret scanning. All keys, passwords and digests are synthetic."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroll.llm import queries
from tallyroll.llm.secret_scan import PLAIN_KINDS, SecretScanner, find_secrets
from tests.comparison import get_sample_folder
from tests.llm.corpora import collect_by_id, make_documents, read_sample_column
from tests.support import collect_sorted_rows

# One rule per secret kind: (pattern, capture group to check, minimum length of that group).
RULES = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
)
FRAGMENTS = [
    "token",
    "ToKen",
    "toKen",
    "api_key",
    "secret",
    *"=: '\"é🚲\n",
    "AKIA",
    "ABCDEF",
    "0123456789abcdef",
    "x1",
]


def find_reference_matches(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        (PLAIN_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def scanner(ranks) -> SecretScanner:
    return SecretScanner(ranks)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_plain_spans_match_reference(scanner, text):
    assert [
        span[:3] for span in scanner.find(text) if span.is_plain
    ] == find_reference_matches(text)


@pytest.mark.parametrize(
    "alphabet", [ascii_letters + digits + "+/", ascii_lowercase + digits, ascii_letters]
)
@pytest.mark.parametrize("length", [24, 40])
def test_detects_random_strings_with_high_recall(scanner, alphabet, length):
    keys = [
        "".join(random.Random(seed).choices(alphabet, k=length)) for seed in range(200)
    ]
    assert (
        sum(
            scanner.find(f"é {key}.") == [("random", 2, 2 + length, False)]
            for key in keys
        )
        >= 190
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestUpload2 getElementsByTagNameNS",
        "MAX_RETRY_COUNT_PER_HOST x86_64-pc-linux-gnu-gcc-12 2024-01-31T10_20_30",
        "https://example.org/docs/v2/en-US/api_reference/index",
        "id 3f2b8c1e-9d4a-4e7b-8a6c-0f1e2d3c4b5a and /jobs/3f2b8c1e-9d4a-4e7b-8a6c-0f1e2d3c4b5a/log",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        'integrity="sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC"',
        "data:image/png;base64,iVBORw0KGgoQx7ZpNSUhEUgAkz3B",
        "12345678901234567890123 -------------------- zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz",
    ],
)
def test_words_identifiers_and_known_digests_are_not_flagged(scanner, harmless):
    assert scanner.find(harmless) == []


def test_long_random_string_yields_single_span(scanner):
    key = "".join(random.Random(0).choices(ascii_letters, k=300_000))
    assert scanner.find(key) == [("random", 0, len(key), False)]


def test_redaction_merges_overlapping_spans(spark, scanner):
    texts = [f"🚲 token = '{'ab12' * 10}' and q7Zk2LxP9vRt4WmB8nYc3HdJ.", "clean", None]
    scanned_df = find_secrets(make_documents(spark, texts), scanner)
    assert collect_by_id(scanned_df, "redacted") == {
        0: "🚲 [REDACTED]' and [REDACTED].",
        1: "clean",
        2: None,
    }


def test_query_counts_and_hashes_plain_spans(spark, ranks):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_matches(text)
        )
        return (
            doc_id,
            *map(serialized.count, PLAIN_KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = sorted(
        build_expected_row(*document)
        for document in read_sample_column("documents", "text", "sf0.01").items()
    )
    assert (
        collect_sorted_rows(queries.secret_spans(spark, get_sample_folder("sf0.01")))
        == expected
    )
