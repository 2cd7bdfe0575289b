"""WARC archives in which equal payloads are stored once.

Writing: headers, without payloads, are grouped by payload digest; of each group one
record is the response with the payload, and the others are revisit records that
refer to it.  What was found joins the pages by their ids, so a payload with many
copies doesn't gather them in one task.
Reading: revisit records are joined to their responses again.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tessera.llm.storage import new_file, open_file
from tessera.session import checkpoint

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@arrow_udf(StringType())
def payload_digest(payloads: pa.Array) -> pa.Array:
    """Base32 SHA-1 of each text in UTF-8; null counts as empty."""
    return pa.array([_base32_sha1((x.as_py() or "").encode()) for x in payloads], pa.string())


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _uri(url: str | None) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]|^`{}\\\"<>") if url else "about:blank"


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["first_id"] is not None and row["first_id"] != row["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _record_id(row["first_id"], row["digest"]), "WARC-Refers-To-Target-URI": _uri(row["first_url"])}
    block = http if revisit else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and list the archives.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id is the response and the others revisit it; a repeated row of
    the response, or one without page_id, is a response too.  Smaller payloads are
    always responses.  Returns path and n_records of each archive; they are written
    when the result is first used, so materialise it once.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html").withColumn("content", F.xxhash64("html"))
    shared = (F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes) & F.col("page_id").isNotNull()
    headers = checkpoint(rows.select("page_id", "url", "content", payload_digest("html").alias("digest"), shared.alias("shared")))
    first = headers.where("shared").groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("first"))
    kinds = headers.groupBy("page_id", "content", "digest", "shared").agg(F.lit(1).alias("one"))
    found = kinds.join(first.hint("merge"), "digest", "left").select(
        F.col("page_id").alias("id"), F.col("content").alias("of"), "digest",
        F.when(F.col("shared"), F.col("first.page_id")).alias("first_id"), F.col("first.url").alias("first_url"),
    )
    judged = rows.join(found.hint("merge"), F.col("page_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of"))).drop("id", "of", "content")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, count = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(uri) as out:
            for batch in batches:
                for k in range(len(batch)):
                    gzip = zlib.compressobj(wbits=31)
                    out.write(gzip.compress(_record(batch.slice(k, 1).to_pylist()[0], date)) + gzip.flush())
                count += len(batch)
        if count:
            yield pa.RecordBatch.from_pydict({"path": [uri], "n_records": [count]})

    return judged.mapInArrow(write, "path string, n_records long")


def _records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one record in memory at a time."""
    data, gzip = bytearray(), zlib.decompressobj(wbits=31)
    with open_file(uri) as file:
        left = b""
        while chunk := left or file.read(_READ):
            data += gzip.decompress(chunk)
            left = gzip.unused_data
            if gzip.eof:  # a record is a gzip member
                head, _, rest = bytes(data).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield fields, rest[: int(fields["Content-Length"])]
                data, gzip = bytearray(), zlib.decompressobj(wbits=31)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of written archives, with revisits resolved.

    Returns page_id, payload_bytes, payload_digest (bare base32), record_type and
    refers_to, the page_id of the response that a revisit refers to.
    """
    schema = "record_id string, target_id string, page_id long, payload_bytes long, payload_digest string, record_type string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for fields, block in _records(path):
                    payload = block.partition(b"\r\n\r\n")[2]
                    response = fields["WARC-Type"] == "response"
                    rows.append({
                        "record_id": fields["WARC-Record-ID"], "target_id": fields.get("WARC-Refers-To"), "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                        "payload_bytes": len(payload) if response else None, "payload_digest": _base32_sha1(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": fields["WARC-Type"],
                    })
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    records = archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("record_id").agg(F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("n")).withColumnRenamed("record_id", "target_id")
    resolved = records.join(originals.hint("merge"), "target_id", "left")
    return resolved.select("page_id", F.coalesce("payload_bytes", "n").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


_ARROW = pa.schema([("record_id", pa.string()), ("target_id", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string())])
