"""Text expressions: word tokens of lower-cased text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.config import TOKEN_PATTERN, WORD_PATTERN


def token_array(text: Column | str, pattern: str = TOKEN_PATTERN, fold_apostrophes: bool = False) -> Column:
    """All maximal matches of ``pattern`` in the lower-cased text, repeats kept, in order.

    Null text gives null (no tokens after ``explode``). With ``fold_apostrophes`` a curly
    apostrophe is first replaced by a straight one, so ``i’m`` and ``i'm`` become one word.
    """
    col = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(col)
    if fold_apostrophes:
        lowered = F.translate(lowered, "’", "'")
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def contains_letter(word: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """True when the token contains a match of ``pattern`` anywhere (unanchored)."""
    col = F.col(word) if isinstance(word, str) else word
    return col.rlike(pattern)
