"""Parse landed API responses into typed records. Invalid input gets a reject reason and never fails a job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.labels import MISSING_CODE
from tallyroll.operators.paging import LISTING_KEY, OK, find_stop_pages, with_stop_page
from tallyroll.operators.sizing import repartition_if_small
from tallyroll.scratch import materialize
from tallyroll.session import enabled
from tallyroll.sources.service import RECORDS_KEY

# JSON keys of the API's roster and expense records.
ID_KEY = "id"
NAME_KEY = "nome"
PARTY_KEY = "siglaPartido"
STATE_KEY = "siglaUf"
DATE_KEY = "dataDocumento"
AMOUNT_KEY = "valorDocumento"
CATEGORY_KEY = "tipoDespesa"
CODE_KEY = "codDocumento"

# Defaults for a party or state whose key is absent from the record.
NO_PARTY, NO_STATE = "S/P", "??"

# Sentinel position for page-level rejects.
PAGE_LEVEL_POS = -1

REQUEST_FAILED = "status IS DISTINCT FROM 200"
BODY_IS_BLANK = r"(body IS NULL OR body NOT RLIKE r'(?U)\S')"

_PAGE_COLUMNS = (*LISTING_KEY, "page", "page_state")

# Duplicate keys are valid JSON and the last value is used, but Spark rejects such documents by default.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Parsing drops trailing zeros and rounds numbers with an exponent or over 38 digits. To preserve such a code
# or amount, copy its raw text into a sibling field with a suffixed key before parsing.
_RAW_SUFFIX = "_as_sent"
_LOSSY_NUMBER_PATTERN = (
    rf'"(?:({CODE_KEY})"\s*+:\s*+(?=-0|-?\d++[.eE]|-?\d{{39}})'
    rf'|({AMOUNT_KEY})"\s*+:\s*+(?=-?[\d.]++[eE]|-?[\d.]{{39}}))'
    r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
_BODY_WITH_RAW_NUMBERS = f"""regexp_replace(body, r'{_LOSSY_NUMBER_PATTERN}', '$0,"$1$2{_RAW_SUFFIX}":"$3"')"""


def _field_expr(key: str, kind: str = "string") -> str:
    """Build the SQL for a top-level record field. As a variant, an explicit null differs from an absent key."""
    return f"try_variant_get(record, '$.{key}', '{kind}')"


def _raw_number_expr(key: str) -> str:
    """Build the SQL for the raw text of a number that parsing would alter. It yields null for any other value."""
    return f"IF({_field_expr(key + _RAW_SUFFIX, 'double')} = {_field_expr(key, 'double')}, {_field_expr(key + _RAW_SUFFIX)}, NULL)"


def _parse_member_fields(records: DataFrame) -> DataFrame:
    def field_or_default(key: str, default: str) -> str:
        return f"IF({_field_expr(key, 'variant')} IS NULL, '{default}', {_field_expr(key)})"

    has_integer_id = f"schema_of_variant({_field_expr(ID_KEY, 'variant')}) = 'BIGINT'"
    reason_expr = f"IF(member_id IS NULL OR {_field_expr(NAME_KEY, 'variant')} IS NULL, 'missing_field', NULL)"
    return records.selectExpr(
        "*",
        f"IF({has_integer_id}, {_field_expr(ID_KEY, 'bigint')}, NULL) AS member_id",
        f"{_field_expr(NAME_KEY)} AS name",
        f"{field_or_default(PARTY_KEY, NO_PARTY)} AS party",
        f"{field_or_default(STATE_KEY, NO_STATE)} AS state",
    ).withColumn("reason", F.expr(reason_expr))


def _parse_expense_fields(records: DataFrame) -> DataFrame:
    # Only JSON numbers may have an exponent. Zero out tiny values, as a huge negative exponent would stall the cast.
    amount_expr = r"""CASE WHEN abs(try_cast(numeral AS DOUBLE)) < 0.001 THEN '0'
                      WHEN numeral IS NOT NULL THEN numeral
                      WHEN sent_amount RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' THEN sent_amount END"""
    has_date_prefix = r"sent_date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    reason_expr = """CASE WHEN sent_date IS NULL OR sent_date = '' THEN 'missing_date'
                     WHEN expense_date IS NULL THEN 'bad_date'
                     WHEN sent_amount IS NOT NULL AND amount IS NULL THEN 'bad_amount' END"""
    return (
        records.selectExpr(
            "*",
            f"{_field_expr(DATE_KEY)} AS sent_date",
            f"{_field_expr(AMOUNT_KEY)} AS sent_amount",
        )
        .selectExpr("*", f"{_raw_number_expr(AMOUNT_KEY)} AS numeral")
        .selectExpr(
            "*",
            f"IF({has_date_prefix}, try_cast(left(sent_date, 10) AS DATE), NULL) AS expense_date",
            f"try_cast({amount_expr} AS DECIMAL(18,2)) AS amount",
            f"{_field_expr(CATEGORY_KEY)} AS category",
            f"coalesce({_raw_number_expr(CODE_KEY)}, {_field_expr(CODE_KEY)}, '{MISSING_CODE}') AS doc_code",
        )
        .withColumn("reason", F.expr(reason_expr))
    )


@dataclass(frozen=True)
class PageKind:
    """One of the API's two listing types, with its owner ID column, record fields and parser."""

    source: str
    owner: str
    fields: tuple[str, ...]
    decode: Callable[[DataFrame], DataFrame]


ROSTER = PageKind(
    "roster",
    "chamber_id",
    ("member_id", "name", "party", "state"),
    _parse_member_fields,
)
EXPENSES = PageKind(
    "expenses",
    "member_id",
    ("expense_date", "amount", "category", "doc_code"),
    _parse_expense_fields,
)


def _parse_pages(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Add `page_state`, `record_count` and the untyped `records` to each page. Duplicate pages may remain.

    JSON nested 1,000 levels deep or with a number of over 1,000 digits exceeds the parser's limits and is `bad_json`.
    """
    # Spark ignores content after a JSON value. Parse `[body, checksum]` and verify the checksum to detect it.
    framed_expr = f"try_parse_json(concat('[', {_BODY_WITH_RAW_NUMBERS}, ',', xxhash64(body), ']')) AS framed"
    state_expr = f"""CASE WHEN {REQUEST_FAILED} THEN 'http_error'
                     WHEN {BODY_IS_BLANK} THEN 'empty_body'
                     WHEN try_variant_get(framed, '$[1]', 'bigint') IS DISTINCT FROM xxhash64(body) THEN 'bad_json'
                     WHEN array_size(records) > 0 THEN '{OK}'
                     ELSE 'no_records' END AS page_state"""
    return (
        repartition_if_small(pages, "run_id", kind.owner, "page")
        .selectExpr("*", f"{kind.owner} AS source_id", framed_expr)
        .selectExpr(
            "*",
            f"try_variant_get(framed, '$[0].{RECORDS_KEY}', 'array<variant>') AS records",
        )
        .selectExpr("*", state_expr)
        .withColumn("records", F.expr(f"IF(page_state = '{OK}', records, NULL)"))
        .withColumn("record_count", F.expr("coalesce(array_size(records), 0)"))
    )


def classify_pages(pages: DataFrame, kind: PageKind, *extra_cols: str) -> DataFrame:
    """Return one row per landed page, with its `page_state`, `record_count` and `extra_cols`."""
    with enabled(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(
            _parse_pages(pages, kind)
            .select(*_PAGE_COLUMNS, "record_count", *extra_cols)
            .distinct()
        )


def get_page_status(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return each page's state and whether it is used when its listing is read in page order."""
    page_states = classify_pages(pages, kind)
    return with_stop_page(page_states, find_stop_pages(page_states)).selectExpr(
        "run_id",
        f"source_id AS {kind.owner}",
        "page",
        "page_state",
        "record_count",
        "coalesce(page < stop_page, false) AS is_used",
    )


def _decode_entries(pages: DataFrame, kind: PageKind) -> DataFrame:
    records = _parse_pages(pages, kind).selectExpr(
        "*", "monotonically_increasing_id() AS response_id"
    )
    records = records.selectExpr(
        "response_id",
        *_PAGE_COLUMNS,
        f"IF(page_state NOT IN ('{OK}', 'no_records'), concat_ws(' ', status, error, body), NULL) AS page_fault",
        "posexplode_outer(records) AS (pos, record)",
    )
    return kind.decode(records).selectExpr(
        "response_id",
        *_PAGE_COLUMNS,
        f"coalesce(pos, {PAGE_LEVEL_POS}) AS pos",
        *kind.fields,
        "CASE WHEN pos IS NOT NULL THEN reason WHEN page_fault IS NOT NULL THEN page_state END AS reason",
        "CASE WHEN pos IS NULL THEN page_fault WHEN reason IS NOT NULL THEN to_json(record) END AS payload",
    )


def decode_pages(
    pages: DataFrame, kind: PageKind, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize one entry per record of each usable page, and one at `PAGE_LEVEL_POS` for any other page.

    Invalid entries have a `reason` and the offending text as `payload`. Each body is parsed once, in the task that
    reads it, without a shuffle. A page that landed twice therefore appears twice, with different `response_id`s.
    """
    with enabled(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(_decode_entries(pages, kind), reader=reader)


@dataclass(frozen=True)
class DecodedPages:
    """All `decoded` entries, the `responses` selected by reading each listing in page order, and their `runs`."""

    kind: PageKind
    decoded: DataFrame
    responses: DataFrame
    runs: list[int]

    @property
    def entries(self) -> DataFrame:
        """The entries from page 1 through each stop page."""
        selected = self.decoded.join(
            self.responses, ["run_id", "response_id"], "left_semi"
        )
        return selected.drop("response_id", "page_state")

    def records(self, also: str | None = None) -> DataFrame:
        """Return valid records with their positions, plus those whose only reject reason is `also`."""
        is_included = F.col("reason").isNull() | (F.col("reason") == F.lit(also))
        position_cols = ("run_id", f"source_id AS {self.kind.owner}", "page", "pos")
        return (
            self.entries.filter(f"pos > {PAGE_LEVEL_POS}")
            .filter(is_included)
            .selectExpr(*position_cols, *self.kind.fields)
        )

    def rejects(self) -> DataFrame:
        """Return the invalid records and the failed pages that stopped pagination."""
        return self.entries.filter("reason IS NOT NULL").selectExpr(
            f"'{self.kind.source}' AS source",
            *LISTING_KEY,
            "page",
            "pos",
            "reason",
            "payload",
        )


def read_pages(
    pages: DataFrame, kind: PageKind, reader: SparkSession | None = None
) -> DecodedPages:
    """Read each listing from page 1 until a page is missing, failed or empty, deduplicating repeated pages.

    Responses are selected using one row per page. Records are then joined on their response, a key that
    avoids skew regardless of listing length or the number of duplicates of a page.
    """
    decoded = decode_pages(pages, kind, reader)
    deduped_pages = (
        decoded.filter("pos <= 0")
        .groupBy(*_PAGE_COLUMNS)
        .agg(F.expr("min(response_id) AS response_id"))
    )
    selected = with_stop_page(
        deduped_pages, find_stop_pages(decoded.filter("pos <= 0"))
    ).filter("stop_page IS NOT NULL")
    observation = Observation()
    responses = materialize(
        selected.select("run_id", "response_id").observe(
            observation, F.collect_set("run_id").alias("runs")
        )
    )
    return DecodedPages(kind, decoded, responses, sorted(observation.get["runs"]))
