"""URL rules looked up in a sorted array of 64-bit digests that executors map into memory."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.decontamination import CAPITALS, SMALL
from textlens.session import new_output_path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def _index(rules: list[tuple[str, str, str]]) -> bytes:
    """The rule file: digests in ascending order, then ends and text of the full rules."""
    import xxhash

    digest = lambda rule: xxhash.xxh64_intdigest(f"{rule[0]}{rule[1]}".encode())
    ordered = sorted(set(rules), key=digest)
    texts = ["\t".join(r).encode() for r in ordered]
    out = io.BytesIO()
    out.write(np.array([len(ordered)], "<u8").tobytes())
    out.write(np.array([digest(r) for r in ordered], "<u8").tobytes())
    out.write(np.cumsum([0] + [len(t) for t in texts]).astype("<u8").tobytes())
    out.write(b"".join(texts))
    return out.getvalue()


def _settled(rules: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Rules with small letters in their hosts, and one verdict each: block, if both are listed."""
    found: dict[tuple[str, str], str] = {}
    for host, path, verdict in rules:
        key = (host.translate(str.maketrans(CAPITALS, SMALL)), path)
        found[key] = max(found.get(key, verdict), verdict)
    return [(*key, verdict) for key, verdict in found.items()]


def _share(spark: SparkSession, data: bytes) -> str:
    """Write a file to the shared folder and have Spark bring it to every executor; its name there."""
    path = new_output_path(spark, "url-rules")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return posixpath.basename(path)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``.

    ``rules`` holds (host, path, verdict). A rule fits its host and all subdomains if the
    URL's path starts with the rule's path; the longest rule wins. ``rule`` is its host and
    path, or null where none fits and the verdict is ``otherwise``. Of equally long rules, the one
    with the longer host wins. Capitals in a rule's host don't matter, and a rule listed with both verdicts
    blocks. Repeated rows each get a row. ``page_id`` may have any type.

    The rules go to the executors as one file. Each batch of URLs probes it with the
    digests of all host endings and path beginnings that a rule could have, by binary
    search, and compares the full text of what it finds.
    """
    name = _share(pages.sparkSession, _index(_settled(rules)))
    lengths = sorted({len(path) for _, path, _ in rules})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        file = np.memmap(SparkFiles.get(name), np.uint8, "r")
        n = int(file[:8].view("<u8")[0])
        digests, ends = file[8:8 + 8 * n].view("<u8"), file[8 + 8 * n:16 + 16 * n].view("<u8")
        texts = file[16 + 16 * n:]
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            owners, probes = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".")
                for k in range(len(labels)):
                    ending = ".".join(labels[k:])
                    for length in lengths:
                        if length <= len(path):
                            owners.append(i)
                            probes.append((ending, path[:length]))
            wanted = np.array([xxhash.xxh64_intdigest((h + p).encode()) for h, p in probes], "<u8")
            first, last = np.searchsorted(digests, wanted), np.searchsorted(digests, wanted, "right")
            best: dict[int, tuple[int, int, str, str]] = {}
            for at in np.flatnonzero(last > first).tolist():
                for place in range(first[at], last[at]):
                    host, path, verdict = texts[int(ends[place]):int(ends[place + 1])].tobytes().decode().split("\t")
                    if (host, path) == probes[at]:
                        fits = (len(host + path), len(host), host + path, verdict)
                        best[owners[at]] = max(best.get(owners[at], fits), fits)
            found = [best[i][2:] if i in best else (None, otherwise) for i in range(len(hosts))]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array([r for r, _ in found], pa.string()),
                 pa.array([v for _, v in found], pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col("url"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string")
