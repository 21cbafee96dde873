"""Build array literals from small lists, sending them to the JVM in one call rather than one per element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
