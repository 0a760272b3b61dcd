"""Web archives: WARC files written by Spark, and a reader that salvages damaged ones."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure
from cardflow.storage import new_run_dir

VERSION = b"WARC/1.0\r\n"
MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
STARTS = re.compile(rb"WARC/1\.|\x1f\x8b\x08")  # where reading can go on after damage
END = b"\r\n\r\n"  # after every record's block
SMALLEST_REVISIT = 100  # bytes; shorter payloads are stored again rather than referred to
SPACE = b" \t\r\n"
BROADCAST_ROWS = 1_000_000  # digests of repeated payloads; a larger table is shuffled


def write_archives(pages: DataFrame, path: str, payload_mb_per_file: int = 16) -> None:
    """Writes ``pages(page_id, url, html)`` as WARC files into the new folder ``path``.

    A page whose payload (the html in UTF-8, null: empty) equals that of a page with a
    smaller id becomes a revisit record, without the payload, unless it is shorter than
    100 bytes.  Repeated ids and null ids or urls are allowed; a null id never is what
    others refer to.  Other columns are ignored.  A file holds as many pages as have
    ``payload_mb_per_file`` MB on average.

    Records are text, so Spark's text writer stores them, with a record's end as the line
    separator: its commit protocol leaves out the files of failed tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(payload)
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"), size.alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    firsts = pages.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).where("copies > 1").select("digest", "first_id").checkpoint()
    if firsts.count() <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)  # then pages are written where they are read
    found = pages.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(VERSION.decode()),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", urn(F.col("page_id"))), F.lit("")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", urn(F.col("first_id")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    count, total = pages.agg(F.count("*"), F.sum("size")).first()
    per_file = max(1, count * (payload_mb_per_file << 20) // max(total or 0, 1))
    records = found.select(record.alias("value"))
    records.write.option("lineSep", END.decode()).option("maxRecordsPerFile", per_file).text(path)


def _header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


def _record_at(data: bytes, at: int) -> tuple[dict[str, str], int, int] | None:
    """Header fields and the block's start and end, if an intact record begins at ``at``."""
    if not data.startswith(b"WARC/1.", at):
        return None
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None
    fields = _header_fields(data[data.find(b"\r\n", at) + 2 : head])
    length = fields.get("content-length", "")
    end = head + 4 + int(length) if length.isdecimal() else len(data) + 1
    if end > len(data) or data[end : end + 4] not in (END, b""):
        return None
    said = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and said.startswith("sha256:"):
        _, body = _payload(fields, data[head + 4 : end])
        if hashlib.sha256(body).hexdigest() != said[7:]:
            return None
    return fields, head + 4, end


def _payload(fields: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """The HTTP header fields and the payload of a record's block."""
    if "application/http" not in fields.get("content-type", ""):
        return {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    return _header_fields(head), body


def _member_at(data: bytes, at: int) -> tuple[bytes, int]:
    """The content and end of the gzip member at ``at``; end 0 if none holds there."""
    if not data.startswith(MEMBER, at):
        return b"", 0
    inflate, plain, step = zlib.decompressobj(31), [], 1 << 16
    try:
        for start in range(at, len(data), step):
            plain.append(inflate.decompress(data[start : start + step]))
            if inflate.eof:
                return b"".join(plain), min(start + step, len(data)) - len(inflate.unused_data)
    except zlib.error:
        pass
    return b"", 0


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[str, int, int, dict[str, str], bytes]]:
    """Every intact record of an archive, and every stretch of bytes that is not one.

    Yields ``("record", start, end, header fields, block)`` and ``("gap", start, end, {},
    b"")``.  ``data`` holds plain records, gzip members of one or more records each
    (looked for only if ``packed``), or both.  Where a record or member fails its checks
    (form, length, payload digest, checksum), reading goes on at the next version line or
    member that holds, whichever comes first.  For gzip members the positions are those
    of the member.
    """
    at = gap = 0
    while at < len(data):
        plain, end = _member_at(data, at) if packed else (b"", 0)
        if end or data.startswith(b"WARC/1.", at):  # what was passed over ends here
            if data[gap:at].strip(SPACE):
                yield "gap", gap, at, {}, b""
            gap = at
        if end:
            for kind, _, _, fields, block in salvage(plain, packed=False):
                yield kind, at, end, fields, block
            at = gap = end
        elif found := _record_at(data, at):
            fields, start, end = found
            yield "record", at, end, fields, data[start:end]
            at = gap = end + len(data[end : end + 4])
        else:
            again = STARTS.search(data, at + 1)
            at = again.start() if again else len(data)
    if data[gap:].strip(SPACE):
        yield "gap", gap, len(data), {}, b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder.

    Columns: ``file``, ``start`` and ``end`` (bytes), ``kind`` (record or gap), and for
    records ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (both of the full payload, also for revisits) and ``payload``
    (null for revisits).  An archive is one task's work, so archives should stay within
    some tens of MB, as ``write_archives`` makes them.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for kind, start, end, fields, block in salvage(data):
                    row = {"file": path, "start": start, "end": end, "kind": kind}
                    if kind == "record":
                        http, body = _payload(fields, block)
                        revisit = fields.get("warc-type") == "revisit"
                        length = http.get("content-length", "") if revisit else str(len(body))
                        row |= {
                            "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                            "payload_bytes": int(length) if length.isdecimal() else None,
                            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
                            if revisit else hashlib.sha256(body).hexdigest(),
                            "payload": None if revisit else body,
                        }
                        size += len(body)
                    rows.append(row)
                    if size > 4 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORDS)


RECORDS = (
    "file string, start long, end long, kind string, record_type string, record_id string, url string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in RECORDS.split(", ")], dtype=object)
    return frame.astype({"start": "int64", "end": "int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all ``pages`` and reads them back: what each page's record says."""
    folder = new_run_dir(configure(spark), "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).where("kind = 'record'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
