"""Web pages as WARC files, read back through an index.

Writing returns one index row per record: file, offset, length, URL and payload digest.
A reader selects rows of the index first, then reads their byte ranges in order of
offset, joining ranges that lie close together into one read.  Each record is a gzip
member of its own, so any of them can be read alone.  Files of failed task attempts are
in no index and are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import file_system, new_folder

# Payloads below this number of bytes are written again rather than referred to.
LEAST_SHARED_BYTES = 100
# Ranges with smaller gaps are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
# Stored bytes that a reading task gets: at least, while there are few tasks, and at most.
LEAST_TASK_BYTES, MOST_TASK_BYTES = 1 << 21, 1 << 28

_INDEX = ("page_id long, url string, payload_digest string, record_type string, refers_to long, file string, "
          "offset long, length long")
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (refers_to set) holds the response's HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _parsed(raw: bytes) -> tuple:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page_id = int(fields["WARC-Record-ID"][10:-1])
    if fields["WARC-Type"] == "revisit":
        return (page_id, fields.get("WARC-Target-URI"), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "revisit", int(fields["WARC-Refers-To"][10:-1]), None)
    return page_id, fields.get("WARC-Target-URI"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write a record per row of `pages` (page_id, url, html) and return the folder and the stored index.

    The payload is the html in UTF-8, empty for null.  Of records with equal payloads of at least
    LEAST_SHARED_BYTES bytes, the one with the smallest page_id is a response and the others refer to it.
    Control characters in a URL are percent-encoded; a null URL is left out.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "web-archive")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    marked = pages.join(firsts.drop("copies"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))
    files, root = file_system(folder)
    files.create_dir(f"{root}/data", recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        rows, name, offset = [], f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/data/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, page, digest, first in zip(*(batch[c] for c in batch)):
                    first = None if pd.isna(first) else int(first)
                    data = gzip.compress(_record(page_id, url, page.encode(), digest, first, date), 6, mtime=0)
                    out.write(data)
                    rows.append((page_id, url, digest, "response" if first is None else "revisit", first, name, offset, len(data)))
                    offset += len(data)
        index = pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(", ")])
        yield index.astype({"refers_to": "Int64"})

    marked.mapInPandas(write, _INDEX).write.parquet(f"{folder}/index")
    return folder, spark.read.schema(_INDEX).parquet(f"{folder}/index")


def read_records(folder: str, index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of `index` name, read from the archive in `folder`.

    Digests and sizes of responses are taken from the payloads read; a revisit states those of the
    response it refers to.  The payload itself (null for revisits) is left out on request.
    """
    stored_bytes = index.agg(F.sum("length")).first()[0] or 0
    # The index rows are small, whatever they point at: the number of tasks has to come from the bytes to be read.
    tasks = max(min(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored_bytes // LEAST_TASK_BYTES),
                stored_bytes // MOST_TASK_BYTES, 1)
    ranges = (index.select("file", "offset", "length").withColumn("_span", F.floor(F.col("offset") / READ_BYTES))
              .repartition(tasks, "file", "_span").sortWithinPartitions("file", "offset").drop("_span"))
    columns = [c.split()[0] for c in _RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)

        def together(group: list[tuple[str, int, int]]) -> pd.DataFrame:
            name, first, _ = group[0]
            with files.open_input_file(f"{root}/data/{name}") as f:
                data = f.read_at(group[-1][1] + group[-1][2] - first, first)
            found = pd.DataFrame([_parsed(zlib.decompress(data[at - first:at - first + size], 31)) for _, at, size in group],
                                 columns=[*columns, "payload"]).astype({"refers_to": "Int64"})
            return found if payloads else found[columns]

        group: list[tuple[str, int, int]] = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if group and (row[0] != group[0][0] or row[1] - sum(group[-1][1:]) > GAP_BYTES
                              or row[1] + row[2] - group[0][1] > READ_BYTES):
                    yield together(group)
                    group = []
                group.append(row)
        if group:
            yield together(group)

    return ranges.mapInPandas(read, _RECORD + (", payload binary" if payloads else ""))
