"""Small tables built by the tests and written as a data folder.

All rows are made up for the tests: invented questions, therapists and word lists.
"""

from __future__ import annotations

import os
import tempfile

from textlens.sources.lexicons import EMOTION_SCHEMA, STOP_SCHEMA, VALENCE_SCHEMA
from textlens.sources.tables import COUNSEL_SCHEMA

# Seven answer rows: a question answered twice, one filed under two topics, an empty
# question text, a null answer, a number-only token and a word with a leading digit.
GOLDEN_CHAT = [
    (1, "Low", "I'm depressed and I feel completely alone.", "depression", "Alex Rivera Counselor, North",
     "Rest and talk. Talk helps.", 3),
    (1, "Low", "I'm depressed and I feel completely alone.", "depression", "Sam Lee", "Talk to a friend.", 3),
    (2, "Panic", "Panic, panic all the time for 10 days", "anxiety", "Alex Rivera Counselor, South",
     'Breathe "slowly"\nthen rest.', 2),
    (3, "Trust", "Relationships need love and self-esteem", "relationships", "Sam Lee", "Listen.", 0),
    (3, "Trust", "Relationships need love and self-esteem", "intimacy", "Jo Park", "Listen first.", 0),
    (4, "Empty", "", "anxiety", "Jo Park", None, 3),
    (5, "Plain", "My 20s", "parenting", "Jo Park", "Wait.", 0),
]
GOLDEN_STOP = [(w, "core") for w in "i and all the for my a to then".split()]
GOLDEN_VALENCE = [("depressed", -4), ("alone", -2), ("panic", -3), ("love", 3)]
GOLDEN_EMOTION = [("depression", "sadness"), ("depression", "negative"), ("alone", "sadness"),
                  ("panic", "fear"), ("panic", "negative"), ("love", "joy"), ("love", "positive"),
                  ("relationship", "trust")]


def write_folder(spark, chat, stop, valence, emotion) -> str:
    """Write the four tables as ``<folder>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="textlens-data-")
    for name, rows, schema in (("counsel_answers", chat, COUNSEL_SCHEMA), ("stop_lexicon", stop, STOP_SCHEMA),
                               ("valence_lexicon", valence, VALENCE_SCHEMA),
                               ("emotion_lexicon", emotion, EMOTION_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_folder(spark) -> str:
    return write_folder(spark, GOLDEN_CHAT, GOLDEN_STOP, GOLDEN_VALENCE, GOLDEN_EMOTION)
