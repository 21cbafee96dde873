"""Tests for parsing landed pages. The malformed responses are synthetic."""

from datetime import date
from decimal import Decimal

from tallyroll.schemas import EXPENSE_PAGES
from tallyroll.sources.landing import read_json_lines, write_json_lines
from tallyroll.sources.pages import EXPENSES, ROSTER, get_page_status, read_pages
from tests.support import (
    FETCHED_AT,
    body,
    make_expense_record,
    expense_pages,
    page,
    roster_pages,
    collect_sorted_rows,
)

VALID_BODY = body(make_expense_record("2024-01-10", 1))


def decoded(spark, *records: str) -> list[tuple]:
    """Parse JSON expense records and return the date, amount, document code and reject reason of each."""
    parsed = read_pages(
        expense_pages(spark, page(1, 1, 1, f'{{"dados": [{", ".join(records)}]}}')),
        EXPENSES,
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parsed.entries, "pos", "expense_date", "amount", "doc_code", "reason"
        )
    ]


def test_page_state_uses_first_matching_rule(spark):
    cases = [
        (200, VALID_BODY, "ok"),
        (200, f"\n {VALID_BODY} \n", "ok"),
        (200, '{"dados": [], "dados": [1]}', "ok"),
        (206, VALID_BODY, "http_error"),
        (None, None, "http_error"),
        (200, None, "empty_body"),
        (200, " \r\n\t ", "empty_body"),
        (200, VALID_BODY[:-3], "bad_json"),
        (200, f"{VALID_BODY} trailing", "bad_json"),
        (200, f"{VALID_BODY},{VALID_BODY}", "bad_json"),
        (200, f"{VALID_BODY}]", "bad_json"),
        (200, "{'dados': [1]}", "bad_json"),
        (200, '{"dados": [NaN]}', "bad_json"),
        (200, body(), "no_records"),
        (200, '{"dados": "[1]"}', "no_records"),
        (200, f"[{VALID_BODY}]", "no_records"),
        (200, "null", "no_records"),
    ]
    pages = expense_pages(
        spark,
        *(
            page(member_id, 1, 1, text, status)
            for member_id, (status, text, _) in enumerate(cases)
        ),
    )
    states = collect_sorted_rows(
        get_page_status(pages, EXPENSES), "member_id", "page_state"
    )
    assert [state for _, state in states] == [state for _, _, state in cases]


def test_reading_stops_at_first_missing_or_invalid_page(spark):
    pages_with_gap = [
        page(1, 1, page_number, VALID_BODY)
        for page_number in range(-1, 80)
        if page_number != 49
    ]
    second_page_failed = [
        page(2, 1, 1, VALID_BODY),
        page(2, 1, 1, VALID_BODY),
        page(2, 1, 2, VALID_BODY, 503),
        page(2, 1, 3, VALID_BODY),
    ]
    first_page_missing = [page(3, 1, 2, VALID_BODY), page(3, 1, 2**31 - 1, VALID_BODY)]
    status = get_page_status(
        expense_pages(spark, *pages_with_gap, *second_page_failed, *first_page_missing),
        EXPENSES,
    )
    assert collect_sorted_rows(status.filter("is_used"), "member_id", "page") == [
        *((1, page_number) for page_number in range(1, 49)),
        (2, 1),
    ]


def test_landed_pages_are_deduplicated(spark, nothing_is_small):
    body_with_duplicates = body(
        make_expense_record("2024-01-10", 1),
        make_expense_record("2024-01-10", 1),
        make_expense_record("never", 2),
    )
    pages = expense_pages(
        spark,
        *[page(1, 1, 1, body_with_duplicates)] * 200,
        *[page(1, 1, 2, "", 500)] * 3,
    )
    parsed = read_pages(pages.repartition(4), EXPENSES)
    assert collect_sorted_rows(parsed.records(), "page", "pos") == [(1, 0), (1, 1)]
    assert collect_sorted_rows(parsed.rejects(), "page", "reason") == [
        (1, "bad_date"),
        (2, "http_error"),
    ]


def test_amounts_parse_exactly_and_round_half_away_from_zero(spark):
    valid_amounts = {
        "9999999999999999.99": "9999999999999999.99",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "1.0049999999999999999": "1.00",
        "1.5e2": "150.00",
        "1234567890123456.78e0": "1234567890123456.78",
        "1.004" + "9" * 40: "1.00",
        "1e-999999999": "0.00",
        '1e2, "valorDocumento": 7': "7.00",
        '"-12.5"': "-12.50",
    }
    invalid_amounts = [
        "9999999999999999.995",
        "1e400",
        '"1e2"',
        '"1.234,56"',
        '""',
        '" 1"',
        '"1\\n"',
        '"NaN"',
        "true",
        "[1]",
    ]
    records = (
        f'{{"dataDocumento": "2024-01-10", "valorDocumento": {raw_amount}}}'
        for raw_amount in [*valid_amounts, *invalid_amounts, "null"]
    )
    assert [(amount, reason) for _, amount, _, reason in decoded(spark, *records)] == [
        *((Decimal(amount), None) for amount in valid_amounts.values()),
        *[(None, "bad_amount")] * len(invalid_amounts),
        (None, None),
    ]


def test_dates_are_parsed_from_first_ten_characters(spark):
    cases = {
        '"2024-02-29T23:59:59-03:00"': (date(2024, 2, 29), None),
        '"0001-01-01"': (date(1, 1, 1), None),
        '"2023-02-29"': (None, "bad_date"),
        '"2024-2-9"': (None, "bad_date"),
        '"0000-01-01"': (None, "bad_date"),
        '" "': (None, "bad_date"),
        "20240229": (None, "bad_date"),
        '""': (None, "missing_date"),
        "null": (None, "missing_date"),
    }
    results = decoded(
        spark, *(f'{{"dataDocumento": {raw_date}}}' for raw_date in cases)
    )
    assert [(day, reason) for day, _, _, reason in results] == list(cases.values())


def test_doc_codes_are_parsed_as_exact_strings(spark):
    records = [
        '{"codDocumento": 123456789012345678901234}',
        '{"codDocumento": "007"}',
        '{"codDocumento": null}',
        '{"coddocumento": 1, "nested": {"codDocumento": 2}}',
    ]
    assert [code for _, _, code, _ in decoded(spark, *records)] == [
        "123456789012345678901234",
        "007",
        "None",
        "None",
    ]


def test_numeric_doc_codes_are_preserved_verbatim(spark):
    raw_codes = ["1" * 40, "1" * 39 + "2", "1.50", "100.0", "1E3", "-0"]
    assert [
        code
        for _, _, code, _ in decoded(
            spark, *(f'{{"codDocumento" :\n{code}}}' for code in raw_codes)
        )
    ] == raw_codes


def test_string_resembling_numeric_field_is_unchanged(spark):
    category = 'see "codDocumento": 1.50'
    parsed = read_pages(
        expense_pages(
            spark,
            page(1, 1, 1, body(make_expense_record("2024-01-10", 1, 10, category))),
        ),
        EXPENSES,
    )
    assert collect_sorted_rows(parsed.records(), "category", "doc_code") == [
        (category, "1")
    ]


def test_parsing_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    decoded(session, '{"codDocumento": 1, "codDocumento": 2}')
    assert session.conf.getAll == original_conf


def test_roster_defaults_apply_only_to_missing_keys(spark):
    roster_body = body(
        {"id": 7, "nome": "Gil", "earlier": {"siglaPartido": "OLD"}},
        {"id": 8, "nome": None, "siglaPartido": None, "siglaUf": ""},
        {"nome": "No id"},
        {"id": "9", "nome": "Text id"},
        {"id": 10},
        "not an object",
    )
    parsed = read_pages(roster_pages(spark, page(1, 1, 1, roster_body)), ROSTER)
    members = collect_sorted_rows(
        parsed.records(), "pos", "member_id", "name", "party", "state"
    )
    assert members == [(0, 7, "Gil", "S/P", "??"), (1, 8, None, None, "")]
    assert collect_sorted_rows(parsed.rejects(), "pos", "reason") == [
        (pos, "missing_field") for pos in range(2, 6)
    ]


def test_json_lines_round_trip_preserves_values_and_quarantines_corrupt_lines(
    spark, tmp_path
):
    bodies = [None, "", " ", 'two\r\nlines \\u00e9 "quoted"   🚲', VALID_BODY]
    fetched_at = FETCHED_AT.replace(microsecond=123456)
    pages = expense_pages(
        spark,
        *(
            (1, 4, page_number, fetched_at, None, text, "")
            for page_number, text in enumerate(bodies)
        ),
    )
    write_json_lines(pages, str(tmp_path / "landing"))
    corrupt_lines = [
        '{"member_id": 1, "page": 9, "bo',
        '{"member_id": 1, "page": "nine"}',
        '{"status": 200}',
    ]
    (tmp_path / "landing" / "run_id=4" / "damaged.json").write_text(
        "\n".join(corrupt_lines)
    )

    landed = read_json_lines(
        spark, str(tmp_path / "landing"), EXPENSE_PAGES, str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(landed) == collect_sorted_rows(pages)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(
        corrupt_lines
    )
