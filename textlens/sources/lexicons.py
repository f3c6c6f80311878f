"""Word lexicons: stop words, word valence (AFINN style) and word emotions (NRC style)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.sources.tables import table_path

STOP_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lexicon", T.StringType()),
])
VALENCE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("value", T.IntegerType()),
])
EMOTION_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

SCHEMAS = {"stop": STOP_SCHEMA, "valence": VALENCE_SCHEMA, "emotion": EMOTION_SCHEMA}
TABLES = {"stop": "stop_lexicon", "valence": "valence_lexicon", "emotion": "emotion_lexicon"}
# The columns that identify a row of each lexicon.
KEYS = {"stop": ("word", "lexicon"), "valence": ("word",), "emotion": ("word", "sentiment")}


def lexicon_scan(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one lexicon with its declared schema; a file lacking a column fails."""
    schema = SCHEMAS[kind]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_lexicons(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three lexicons of a data folder, keyed ``stop``, ``valence`` and ``emotion``."""
    return {kind: lexicon_scan(spark, table_path(data_dir, TABLES[kind]), kind) for kind in TABLES}


def duplicate_keys(df: DataFrame, kind: str) -> DataFrame:
    """Key values that occur more than once in a lexicon, with their number of rows."""
    keys = list(KEYS[kind])
    return df.groupBy(*keys).count().filter(F.col("count") > 1).withColumnRenamed("count", "rows")
