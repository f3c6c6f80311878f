"""Readers for the raw counselling export and the three word lexicons."""

from textlens.sources.tables import COUNSEL_SCHEMA, read_counsel_answers, read_table
from textlens.sources.csv import csv_scan
from textlens.sources.lexicons import (
    EMOTION_SCHEMA, STOP_SCHEMA, VALENCE_SCHEMA, duplicate_keys, lexicon_scan, read_lexicons,
)

__all__ = [
    "COUNSEL_SCHEMA", "read_counsel_answers", "read_table", "csv_scan",
    "EMOTION_SCHEMA", "STOP_SCHEMA", "VALENCE_SCHEMA", "duplicate_keys", "lexicon_scan",
    "read_lexicons",
]
