"""Helpers for building small test tables. All names, documents and responses in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from tallyroll import schemas

FETCHED_AT = datetime(2025, 2, 3, 3, 0, tzinfo=timezone.utc)
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates may be ISO strings, and amounts may be strings or integers."""

    def cast_value(value, data_type):
        if isinstance(data_type, DateType) and isinstance(value, str):
            return date.fromisoformat(value)
        return (
            Decimal(value)
            if isinstance(data_type, DecimalType) and value is not None
            else value
        )

    records = [
        {
            f.name: cast_value(value, f.dataType)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def body(*records) -> str:
    return json.dumps({"dados": records, "links": []})


def make_expense_record(expense_date, doc_code, amount=10, category="FUEL") -> dict:
    return {
        "dataDocumento": expense_date,
        "codDocumento": doc_code,
        "valorDocumento": amount,
        "tipoDespesa": category,
    }


def page(
    owner_id: int,
    run_id: int,
    page_number: int,
    response_body: str | None,
    status: int | None = 200,
) -> tuple:
    return (
        owner_id,
        run_id,
        page_number,
        FETCHED_AT,
        status,
        response_body,
        None if status else "timed out",
    )


def expense_pages(spark: SparkSession, *pages: tuple) -> DataFrame:
    return table(spark, schemas.EXPENSE_PAGES, pages)


def roster_pages(spark: SparkSession, *pages: tuple) -> DataFrame:
    return table(spark, schemas.ROSTER_PAGES, pages)


def expense_feed(spark: SparkSession, *records: tuple) -> DataFrame:
    """Build an expense feed from `(run_id, member_id, expense_date, amount, doc_code)` tuples in arrival order."""
    rows = [
        (member_id, run_id, 1, pos, FETCHED_AT, expense_date, amount, "FUEL", doc_code)
        for pos, (run_id, member_id, expense_date, amount, doc_code) in enumerate(
            records
        )
    ]
    return table(spark, schemas.EXPENSE_FEED, rows)


def member_feed(spark: SparkSession, *records: tuple) -> DataFrame:
    """Build a member feed from `(run_id, member_id, name, party)` tuples in arrival order."""
    rows = [
        (member_id, run_id, 1, pos, FETCHED_AT, name, party, "XA")
        for pos, (run_id, member_id, name, party) in enumerate(records)
    ]
    return table(spark, schemas.MEMBER_FEED, rows)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
