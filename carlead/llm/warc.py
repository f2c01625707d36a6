"""Write pages as WARC archives and read them back.

Each page becomes an HTTP response in chunked transfer framing. Pages with equal
payloads are stored once; the others become revisit records that refer to it. A
message longer than a segment is cut: continuation records carry its further
parts. Reading groups the segments by their origin's identifier, orders them by
number, verifies the total length and undoes the chunked framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import broadcast_if_small, stage

CRLF = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Transfer-Encoding: chunked{CRLF}{CRLF}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: 160 bits are 32 digits of 5 bits, converted 40 bits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, id_: Column, headers: list[Column], block: Column) -> Column:
    """One record as text, without the two line ends that close it."""
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), id_, F.lit(">"))]
    return F.concat(F.concat_ws(CRLF, *lines, *headers, length), F.lit(CRLF + CRLF), block)


def _header(name: str, value: Column) -> Column:
    """A header line, or NULL where the value is NULL."""
    return F.concat(F.lit(f"{name}: "), value)


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4096,
) -> None:
    """Write gzip-compressed WARC files to the new folder ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is the response. A NULL payload is empty, a NULL url is
    left out. Ids must be unique and not NULL; rows without an id are not written.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"\s", "%20").alias("url"), payload.alias("payload")
    )
    digests = rows.select("id", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("size"))
    digests = stage(digests, "warc")
    latest = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    revisits = digests.where(F.col("size") >= min_revisit_bytes).join(latest.where("n > 1"), "digest").where("id != refers_to")
    revisits = broadcast_if_small(stage(revisits.select("id", "refers_to"), "warc"))

    urn = lambda id_: F.concat(F.lit("urn:page:"), id_.cast("string"))
    size = F.octet_length("payload")
    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(chunk_bytes))).otherwise(F.array().cast("array<int>"))
    part = lambda bytes_, start, length: F.substring(bytes_, start + 1, length).cast("string")
    chunk = lambda at: F.concat(
        F.lower(F.hex(F.least(F.lit(chunk_bytes), size - at).cast("long"))),
        F.lit(CRLF), F.col("payload").substr(at + 1, F.lit(chunk_bytes)).cast("string"), F.lit(CRLF),
    )
    framed = F.concat(F.lit(HTTP_HEAD), F.array_join(F.transform(starts, chunk), ""), F.lit("0" + CRLF + CRLF))
    messages = rows.join(revisits, "id", "left").select(
        "id", "url", "refers_to",
        base32_sha1(F.col("payload")).alias("digest"),
        F.when(F.col("refers_to").isNull(), framed).otherwise(F.lit("")).cast("binary").alias("message"),
    )
    total = F.octet_length("message")
    segments = messages.withColumn("total", total).select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(segment_bytes))).alias("at")
    )
    number, several = F.floor(F.col("at") / segment_bytes) + 1, F.col("total") > segment_bytes
    first, last = F.col("at") == 0, F.col("at") + segment_bytes >= F.col("total")
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").when(first, "response").otherwise("continuation")
    headers = [
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(REVISIT_PROFILE))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<"), urn(F.col("refers_to")), F.lit(">"))),
        _header("WARC-Segment-Number", F.when(several, number.cast("string"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<"), urn(F.col("id")), F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(several & last, F.col("total").cast("string"))),
    ]
    own_id = F.concat(urn(F.col("id")), F.when(first, F.lit("")).otherwise(F.concat(F.lit(":"), number.cast("string"))))
    block = F.col("message").substr(F.col("at") + 1, F.lit(segment_bytes)).cast("string")
    segments.select(_record(kind, own_id, headers, block).alias("value")).write.option("compression", "gzip").option(
        "lineSep", CRLF + CRLF
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip().strip("<>")
        yield headers, archive.read(int(headers.get("content-length", 0)))


def unchunk(body: bytes) -> bytes | None:
    """Payload of a body in chunked transfer framing; None if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def http_payload(message: bytes) -> bytes | None:
    """Payload of an HTTP response; None if it is incomplete."""
    head, blank, body = message.partition(b"\r\n\r\n")
    if not blank:
        return None
    return unchunk(body) if b"transfer-encoding: chunked" in head.lower() else body


RECORD_SCHEMA = (
    "id string, type string, url string, digest string, refers_to string, "
    "segment int, origin string, total long, block binary"
)


def read_records(files: DataFrame, segmented: bool) -> DataFrame:
    """Records of archive files (``content``, gzip or plain): those cut into segments, or the whole ones."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = content.as_py()
                archive = gzip.open(io.BytesIO(raw)) if raw[:2] == b"\x1f\x8b" else io.BytesIO(raw)
                rows = []
                for head, block in parse_records(io.BufferedReader(archive, 1 << 20)):
                    number = head.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    total = head.get("warc-segment-total-length")
                    rows.append((
                        head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"),
                        head.get("warc-payload-digest"), head.get("warc-refers-to"),
                        int(number or 0), head.get("warc-segment-origin-id"), int(total) if total else None, block,
                    ))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return files.select("content").mapInArrow(records, RECORD_SCHEMA)


ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split(" ") for f in RECORD_SCHEMA.split(", ")]
    columns = [pa.array(values, ARROW_TYPES[kind]) for (_, kind), values in zip(fields, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def read_warc(files: DataFrame) -> DataFrame:
    """Responses and revisits of archive files, as read by the ``binaryFile`` source.

    Returns id, type, url, refers_to, payload (binary) and ``intact``: whether all
    segments are there with their declared total length, the framing is complete
    and the payload has the declared SHA-1. A revisit has no payload of its own.
    """
    origin = F.coalesce("origin", "id")
    pieces = F.sort_array(F.collect_list(F.struct("segment", "block")))
    whole_of = lambda column: F.max(F.when(F.col("segment") == 1, F.col(column))).alias(column)
    joined = (
        read_records(files, segmented=True)
        .groupBy(origin.alias("id"))
        .agg(*[whole_of(c) for c in ("type", "url", "digest", "refers_to")], F.max("total").alias("total"), pieces.alias("pieces"))
        .withColumn("block", F.array_join(F.transform("pieces", lambda p: p["block"].cast("string")), "").cast("binary"))
        .withColumn("complete", F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False)))
    )
    columns = ["id", "type", "url", "digest", "refers_to", "block", "complete"]
    records = read_records(files, segmented=False).withColumn("complete", F.lit(True)).select(columns).union(joined.select(columns))

    @F.pandas_udf("payload binary, intact boolean")
    def decoded(blocks: pd.Series, digests: pd.Series) -> pd.DataFrame:
        payloads = [http_payload(b) for b in blocks]
        intact = [
            p is not None and (not d or d == "sha1:" + base64.b32encode(hashlib.sha1(p).digest()).decode())
            for p, d in zip(payloads, digests)
        ]
        return pd.DataFrame({"payload": pd.Series(payloads, dtype=object), "intact": intact})

    response = F.col("type") == "response"
    return (
        records.where(F.col("type").isin("response", "revisit"))
        .withColumn("decoded", decoded.asNondeterministic()("block", "digest"))
        .select(
            "id", "type", "url", "refers_to", "digest",
            F.when(response, F.col("decoded.payload")).alias("payload"),
            F.when(response, F.col("decoded.intact") & F.col("complete")).otherwise(True).alias("intact"),
        )
    )
