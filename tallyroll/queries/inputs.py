"""Input readers and store setup shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.reports.scope import Scope
from tallyroll.scratch import create_scratch_folder
from tallyroll.sources.store import Store
from tallyroll.sources.tables import input_location, read_input


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in table_names]


def load_full_scope(spark: SparkSession, data_dir: str) -> Scope:
    """Return a scope covering all expenses of all known members."""
    return Scope(*read_inputs(spark, data_dir, "expenses", "members"))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the members and expenses in `data_dir`."""
    return create_empty_store(spark).adopt(
        input_location(data_dir, "members"), input_location(data_dir, "expenses")
    )
