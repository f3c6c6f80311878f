"""Author keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.config import THERAPIST_KEY_LENGTH


def therapist_key(info: Column | str, length: int = THERAPIST_KEY_LENGTH) -> Column:
    """The first ``length`` characters (code points) of the therapist description, untrimmed.

    The description carries name, credentials and place; the same therapist appears with
    several credential lines, so only the leading characters identify them.
    """
    col = F.col(info) if isinstance(info, str) else info
    return F.substring(col, 1, length)
