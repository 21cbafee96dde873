"""Explicit schemas for every table that is read. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    base_fields = base.fields if base else []
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


MEMBERS = schema(member_id=LONG, name=TEXT, party=TEXT, state=TEXT)
EXPENSES = schema(
    doc_code=TEXT, member_id=LONG, expense_date=DATE, amount=AMOUNT, category=TEXT
)

# Lineage columns identify each stored row's source record. They are null for rows the store was seeded with.
STORED_MEMBERS = schema(MEMBERS, last_run=LONG, chamber_id=LONG, page=INT, pos=INT)
STORED_EXPENSES = schema(
    EXPENSES, added_run=LONG, page=INT, pos=INT, corrected_run=LONG
)

RESPONSE_FIELDS = {
    "run_id": LONG,
    "page": INT,
    "fetched_at": TIMESTAMP,
    "status": INT,
    "body": TEXT,
    "error": TEXT,
}
ROSTER_PAGES = schema(chamber_id=LONG, **RESPONSE_FIELDS)
EXPENSE_PAGES = schema(member_id=LONG, **RESPONSE_FIELDS)

_RECORD_METADATA = schema(
    member_id=LONG, run_id=LONG, page=INT, pos=INT, fetched_at=TIMESTAMP
)
MEMBER_FEED = schema(_RECORD_METADATA, name=TEXT, party=TEXT, state=TEXT)
EXPENSE_FEED = schema(
    _RECORD_METADATA, expense_date=DATE, amount=AMOUNT, category=TEXT, doc_code=TEXT
)

REPORT_REQUESTS = schema(
    request_id=LONG,
    start_month=TEXT,
    end_month=TEXT,
    parties=ArrayType(TEXT),
    member_labels=ArrayType(TEXT),
)

REJECTS = schema(
    source=TEXT,
    run_id=LONG,
    source_id=LONG,
    page=INT,
    pos=INT,
    reason=TEXT,
    payload=TEXT,
)
RUN_LOG = schema(
    run_id=LONG,
    received=LONG,
    missing_date=LONG,
    not_newer=LONG,
    duplicate_code=LONG,
    added=LONG,
    stored_rows=LONG,
)
STOP_LOG = schema(run_id=LONG, member_id=LONG, stop_page=INT, stop_reason=TEXT)
MONTHLY_SUMMARY = schema(
    member_id=LONG,
    month=TEXT,
    row_count=LONG,
    amount_count=LONG,
    total=TOTAL,
    last_run=LONG,
)
MEMBER_TOTALS = schema(member_id=LONG, row_count=LONG, total=TOTAL, last_date=DATE)

INPUT_TABLES = {
    "members": MEMBERS,
    "expenses": EXPENSES,
    "roster_pages": ROSTER_PAGES,
    "expense_pages": EXPENSE_PAGES,
    "member_feed": MEMBER_FEED,
    "expense_feed": EXPENSE_FEED,
    "report_requests": REPORT_REQUESTS,
}
