"""Label mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping`` exactly (case and blanks matter); keep the rest."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return c if expr is None else expr.otherwise(c)
