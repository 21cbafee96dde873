"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyroll.schemas import LONG, TEXT, schema
from tests.comparison import get_sample_folder
from tests.support import table

DOCUMENTS = schema(doc_id=LONG, text=TEXT)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ta mi no ru se ko ya",
    "bb": "sch ung ber lich ö tz ein ge",
    "cc": "да ни ко ста ло ве ры",
}


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS, enumerate(texts))


def generate_words(seed: int, num_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def substitute_words(
    words: list[str], positions: Iterable[int], prefix: str = "other"
) -> list[str]:
    positions = set(positions)
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def read_sample_column(
    table_name: str, column: str, scale_factor: str = "sf0.001"
) -> dict:
    """Read a sample table column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(
        f"{get_sample_folder(scale_factor)}/{table_name}.parquet"
    )
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select(df.columns[0], column).collect())
