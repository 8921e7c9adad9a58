"""Web pages written to and read from WARC 1.1 archives, with segmented records put together again.

Writing turns each page into an HTTP response in chunked transfer framing. A long response is cut into a first record
and continuation records, which may lie in any file. Reading groups continuations by the record they continue, orders
them by segment number, checks the total length and decodes the chunks. Pages with equal payloads are stored once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.session import materialize

END = "\r\n"
#: Payloads below this size are always stored: a revisit record would save nothing.
SMALLEST_REVISIT = 100


def write_archives(pages: DataFrame, folder: str, crawled: str = "2025-01-01T00:00:00Z", key: str = "page_id", url: str = "url",
                   html: str = "html", segment_characters: int = 16_384, chunk_characters: int = 4_096, file_records: int = 2_000) -> None:
    """Writes one logical record per page into ``folder``; its id is ``urn:page:<key>``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least 100 bytes, the page with the smallest
    key is a response and the others are revisits of it. White space in a url, which a header can't hold, is
    percent-encoded; a null url has no target header.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeats = rows.filter(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeats = materialize(repeats.filter("n > 1").select("digest", "first"), "repeated_payloads")
    rows = rows.join(repeats, "digest", "left")
    revisit = (F.col("bytes") >= SMALLEST_REVISIT) & F.col("first").isNotNull() & (F.col("first") != F.col("id"))

    pieces = lambda text, n: F.regexp_extract_all(text, F.lit(f"(?s).{{1,{n}}}"), F.lit(0))
    chunk = lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(END), c, F.lit(END))
    head = "HTTP/1.1 200 OK" + END + "Content-Type: text/html; charset=utf-8" + END
    chunked = F.concat(F.lit(head + "Transfer-Encoding: chunked" + END * 2),
                       F.array_join(F.transform(pieces(F.col("payload"), chunk_characters), chunk), ""), F.lit("0" + END * 2))
    bodiless = F.concat(F.lit(head + "Content-Length: "), "bytes", F.lit(END * 2))
    rows = rows.withColumn("revisit", revisit).withColumn("block", F.when(F.col("revisit"), bodiless).otherwise(chunked))
    rows = rows.withColumn("parts", pieces(F.col("block"), segment_characters))
    rows = rows.select("id", "url", "digest", "first", "revisit", F.octet_length("block").alias("total"), F.size("parts").alias("n"),
                       F.posexplode("parts").alias("place", "part"))

    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(END))
    number, page = F.col("place") + 1, F.concat(F.lit("<urn:page:"), "id", F.lit(">"))
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    first = F.concat(
        F.when(F.col("revisit"), line("WARC-Type", F.lit("revisit"))).otherwise(line("WARC-Type", F.lit("response"))),
        line("WARC-Record-ID", page), F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha256:"), "digest"),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Refers-To", F.lit("<urn:page:"), "first", F.lit(">")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.when(F.col("n") > 1, line("WARC-Segment-Number", F.lit("1"))).otherwise(""))
    further = F.concat(
        line("WARC-Type", F.lit("continuation")), line("WARC-Record-ID", F.lit("<urn:page:"), "id", F.lit(":"), number, F.lit(">")),
        line("WARC-Segment-Origin-ID", page), line("WARC-Segment-Number", number),
        F.when(number == F.col("n"), line("WARC-Segment-Total-Length", "total")).otherwise(""))
    record = F.concat(
        F.lit("WARC/1.1" + END), F.when(F.col("place") == 0, first).otherwise(further), line("WARC-Date", F.lit(crawled)),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length("part")), F.lit(END), "part")
    # every record ends with two line ends, which the text writer puts after each row
    rows.select(record.alias("value")).write.option("lineSep", END * 2).option("maxRecordsPerFile", file_records).text(folder)


def parse_records(data: bytes):
    """(headers with lower-case names, block) of each record of an uncompressed archive file."""
    at = 0
    while at < len(data):
        if data[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


def unchunk(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    found, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(found)
        found.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and decoded payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    return headers, unchunk(body) if "chunked" in headers.get("transfer-encoding", "").lower() else body


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit in the archive files of ``folder``: record_id, record_type, url, refers_to,
    complete, payload_bytes, payload_digest (hex SHA-256) and payload.

    A segmented record is ``complete`` if its segments run from 1 without a gap and have the stated total length; an
    incomplete one has no payload. A revisit has no payload either, but the size and digest of the one it refers to.
    Files are read whole, one at a time, so their size bounds a task's memory. Empty files have no records.
    """
    kinds = "origin string, number int, total long, record_type string, url string, refers_to string, digest string, block binary"
    names = [k.split()[0] for k in kinds.split(", ")]
    types = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]

    def batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def split(batches):
        for files in batches:
            for data in files.column("content"):
                rows = []
                for h, block in parse_records(data.as_py()):
                    if h["warc-type"] in ("response", "revisit", "continuation"):
                        number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                        rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), number and int(number), total and int(total),
                                     h["warc-type"], h.get("warc-target-uri"), h.get("warc-refers-to"), h.get("warc-payload-digest"), block))
                if rows:
                    yield batch(rows, names, types)

    out = "record_id string, record_type string, url string, refers_to string, complete boolean, payload_bytes long, payload_digest string, payload binary"
    out_names = [k.split()[0] for k in out.split(", ")]
    out_types = [*[pa.string()] * 4, pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def decode(batches):
        for records in batches:
            rows = []
            for r in records.to_pylist():
                parts = sorted(r["parts"], key=lambda p: p["number"] or 1)
                first, block = parts[0], b"".join(p["block"] for p in parts)
                whole = [p["number"] or 1 for p in parts] == list(range(1, len(parts) + 1)) and (
                    first["number"] is None or parts[-1]["total"] == len(block))
                size = digest = payload = None
                if whole:
                    headers, payload = http_payload(block)
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if first["record_type"] == "revisit":
                        length = headers.get("content-length")
                        size, digest, payload = length and int(length), (first["digest"] or "").removeprefix("sha256:") or None, None
                rows.append((r["origin"], first["record_type"], first["url"], first["refers_to"], whole, size, digest, payload))
            if rows:
                yield batch(rows, out_names, out_types)

    files = spark.read.format("binaryFile").load(folder).select("content")
    # both branches below read the files: parsing twice costs less than another copy of all payloads
    records = files.mapInArrow(split, kinds)
    part = F.struct(*names[1:]).alias("part")
    whole = records.filter("number is null").select("origin", F.array(part).alias("parts"))
    cut = records.filter("number is not null").select("origin", part).groupBy("origin").agg(F.collect_list("part").alias("parts"))
    return whole.unionByName(cut).mapInArrow(decode, out)
