"""Words of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Have the session send texts to Python workers about 4 MB at a time, unless it names a size.

    Spark's own 64 MB are held by the executor and by Python, once for each running task.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, text after text, and where each text ends.

    ``texts`` holds no nulls.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py()
    return flat.filter(pa.array(real)), np.append(0, np.cumsum(real))[ends]


def slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """A batch of texts (no nulls) in runs of about ``most`` bytes, to bound a task's memory."""
    runs = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, also with dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"
