"""Column expressions used by the operators; all are built-in Spark SQL functions."""

from textlens.functions.text import contains_letter, token_array
from textlens.functions.keys import therapist_key
from textlens.functions.labels import map_values

__all__ = ["contains_letter", "token_array", "therapist_key", "map_values"]
