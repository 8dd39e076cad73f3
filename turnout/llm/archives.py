"""Web pages written to WARC archives and read back by a verified chain of records.

The mark that opens a record may also stand inside a payload.  So every mark is only a candidate: its
header tells where the next record would start.  From the start of the file these steps are followed
by pointer jumping, and only candidates that are reached are records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.session import work_path

MARK, END = b"WARC/1.", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ID = "urn:page:"


def field(name: str, value: Column | str) -> Column:
    """A header line; none if the value is null.  Line breaks in a value are escaped."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), clean), F.lit(""))


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 2000) -> None:
    """Write one record for each page (``page_id``, ``url``, ``html``; a null html is an empty payload).

    Of equal payloads of at least ``revisit_from`` bytes the one with the largest ``page_id`` is
    stored; the others become revisits that refer to it.  Files hold ``records_per_file`` records at most.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored = (
        own.where(F.octet_length("html") >= revisit_from)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored")
    )
    # Written out first, so that its true size decides whether the pages must be shuffled to join it.
    repeated = work_path(pages.sparkSession, "repeated-payloads")
    stored.write.parquet(repeated)
    stored = pages.sparkSession.read.parquet(repeated)
    revisit = F.col("page_id") < F.col("stored")
    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.0"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit(f"<{ID}"), F.col("page_id"), F.lit(">"))),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{ID}"), F.col("stored"), F.lit(">")))),
        field("WARC-Profile", F.when(revisit, PROFILE)),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.octet_length(body)),
        F.lit(END),
        body,
    )
    rows = own.join(stored, "digest", "left").select(record.alias("value"))
    rows.write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path)


def candidates(data: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Where records may start, where each one's successor would start, and their headers."""
    starts, following, headers = [], [], []
    for mark in re.finditer(re.escape(MARK), data):
        end = data.find(b"\r\n\r\n", mark.start())
        header = data[mark.start() : end] if end >= 0 else b""
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", header)
        if length:
            starts.append(mark.start())
            following.append(end + 4 + int(length[1]) + 4)
            headers.append(header)
    return np.array(starts, np.int64), np.array(following, np.int64), headers


def reached(starts: np.ndarray, following: np.ndarray, size: int) -> np.ndarray:
    """Which candidates the chain from the start of the file reaches; each round doubles the jumps.

    Raises an error if the chain ends anywhere but at the end of the file.
    """
    n = len(starts)
    at = np.searchsorted(starts, following)
    known = (at < n) & (starts[np.minimum(at, n - 1)] == following) if n else np.zeros(0, bool)
    jump = np.append(np.where(known, at, n), n)  # n: no further record
    seen = np.zeros(n + 1, bool)
    seen[0] = n > 0 and starts[0] == 0
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        if (more == seen).all():
            break
        seen, jump = more, jump[jump]
    chain = seen[:n]
    if size and (not chain.any() or following[chain].max() != size):
        raise ValueError("the archive is cut off or damaged: its records do not lead to its end")
    return chain


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``digest`` (SHA-1 as lower-case hex,
    computed from the payload; a revisit's as its header states it) and ``payload`` without HTTP header.
    """

    def value(header: bytes, name: bytes) -> str | None:
        found = re.search(rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", header)
        return found[1].decode("utf-8", "replace").strip("<>") if found else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                starts, following, headers = candidates(data)
                for i in np.flatnonzero(reached(starts, following, len(data))):
                    body = data[starts[i] + len(headers[i]) + 4 : following[i] - 4]
                    payload = body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body
                    kind = value(headers[i], b"warc-type")
                    stated = (value(headers[i], b"warc-payload-digest") or "").removeprefix("sha1:")
                    digest = stated if kind == "revisit" else hashlib.sha1(payload).hexdigest()
                    ids = [value(headers[i], name) for name in (b"warc-record-id", b"warc-refers-to", b"warc-target-uri")]
                    rows.append((ids[0], kind, ids[1], ids[2], digest, payload))
                yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "url", "digest", "payload"])

    schema = "record_id string, record_type string, refers_to string, url string, digest string, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)
