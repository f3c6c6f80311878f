"""Report questions that nobody answered in time, while the log of questions and answers arrives.

Askings are joined to answers as two streams. An asking leaves the join without an answer once
no answer can arrive any more that would have been in time. Until then both wait in the
state store; afterwards they are forgotten, so the job can run for good. Reports are appended as files,
each exactly once, also across restarts with the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOG_SCHEMA = "eventID bigint, kind string, questionID bigint, happenedAt timestamp, arrivedAt timestamp"
WAITING_SCHEMA = "questionID bigint, asked_at timestamp"
_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Events of the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def unanswered_askings(log: DataFrame, answer_hours: int = 48, late_hours: int = 72) -> DataFrame:
    """``questionID, asked_at`` of each asking without an answer within ``answer_hours``.

    Events that arrive before they happened, or more than ``late_hours`` after, are ignored. So
    an asking is settled once a later event lies more than both spans after it. Events
    delivered again change nothing; a question asked at several times has one row for each.
    """
    late = F.unix_micros("arrivedAt") - F.unix_micros("happenedAt")
    # A watermark also drops events that lie exactly on it, hence the millisecond.
    events = log.where(late.between(0, late_hours * 3_600_000_000)).withWatermark(
        "happenedAt", f"{late_hours} hours 1 millisecond")
    asked = events.where("kind = 'asked'").select("questionID", F.col("happenedAt").alias("asked_at")).dropDuplicates(
        ["questionID", "asked_at"])
    answered = events.where("kind = 'answered'").select(F.col("questionID").alias("answered_id"), F.col("happenedAt").alias("answered_at"))
    in_time = F.expr("questionID = answered_id and answered_at >= asked_at"
                     f" and answered_at <= asked_at + interval {answer_hours} hours")
    return asked.join(answered, in_time, "left_outer").where("answered_id is null").select("questionID", "asked_at")


def start_waiting_questions(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append unanswered askings to the Parquet table at ``table_path`` as they are settled."""
    before = spark.conf.get(_POLICY)
    # Time has passed when either stream shows it; a quiet one must not hold reports back.
    spark.conf.set(_POLICY, "max")
    try:
        writer = (unanswered_askings(log_stream(spark, source_dir, files_per_batch)).writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint).queryName("waiting_questions").format("parquet"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(table_path)
    finally:
        spark.conf.set(_POLICY, before)


def run_waiting_questions(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Process every file available now, then return all askings reported so far."""
    start_waiting_questions(spark, source_dir, checkpoint, table_path, files_per_batch).awaitTermination()
    return spark.read.schema(WAITING_SCHEMA).parquet(table_path)
