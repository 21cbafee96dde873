"""Column expressions for member labels and document codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel stored for documents that arrive without a code.
MISSING_CODE = "None"
# Placeholders the service sends instead of a real code. They do not identify a document.
PLACEHOLDER_CODES = ("0", MISSING_CODE)


def member_label() -> Column:
    """Return the label `name (party)`, or null if either column is null."""
    return F.expr("concat(name, ' (', party, ')')")


def normalized_doc_code() -> Column:
    """Return `doc_code` in its stored form, with nulls replaced by `MISSING_CODE`."""
    return F.coalesce("doc_code", F.lit(MISSING_CODE))
