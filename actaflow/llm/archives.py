"""Conversion of legacy ARC archives to WARC, and reading WARC back.

An ARC file opens with a version block that names the fields of the header
lines to come.  Each record is such a line, then as many bytes as the line
declares.  The converter reads these, and makes up what a WARC record needs
and ARC lacks: an identifier, an ISO timestamp, a type and digests.  Of
captures with equal payloads, one keeps the payload and the others become
revisits of it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.llm.binaryfiles import read_binary, write_binary
from actaflow.sources.tables import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("url string, ip string, date string, mime string, head binary, payload binary, digest string, "
          "payload_bytes long, complete boolean, record_id string")
#: Smallest payload worth a revisit record.
REVISIT_BYTES = 1000
#: Compressed bytes unpacked at a time.
PIECE = 1 << 14


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends in a zero byte.  The last byte is
    the highest of the length's; for data of 16 MB and more an empty member
    follows, which readers pass over."""
    def member(part: bytes) -> bytes:
        press = zlib.compressobj(6, zlib.DEFLATED, 31)
        return press.compress(part) + press.flush()

    out = member(data)
    return out if out.endswith(b"\0") else out + member(b"")


def unpacked(data: bytes) -> bytes:
    """An archive's bytes, whether gzipped by record, gzipped whole or plain.
    Members are fed in small pieces, as zlib copies what follows a member."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts, at = [], 0
    while data[at:at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while at < len(data) and not member.eof:
            piece = data[at:at + PIECE]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return b"".join(parts)


def arc_records(data: bytes) -> Iterator[dict]:
    """The captures of an ARC file of version 1 or 2.

    The version block's last line names the header fields; version 1 has five
    and version 2 ten.  A URL may hold blanks, so fields are counted from the
    end.  A record cut off by the end of the file is marked as incomplete.
    Bytes that are no header line, such as stray line ends, are passed over.
    """
    at, fields = 0, 5
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line, at = data[at:end].decode("utf-8", "replace").strip(), end + 1
        found = line.rsplit(" ", fields - 1)
        if len(found) < fields or not found[-1].isdigit():
            continue
        body = data[at:at + int(found[-1])]
        at += int(found[-1])
        if line.startswith("filedesc://"):
            names = [x for x in body.decode("utf-8", "replace").split("\n") if x.strip()]
            fields = len(names[-1].split(" ")) if names else fields
            continue
        yield {"url": found[0], "ip": found[1], "date": found[2], "mime": found[3], "body": body,
               "complete": len(body) == int(found[-1])}


def iso_date(stamp: str) -> str:
    """ARC's digits YYYYMMDDhhmmss as an ISO timestamp; missing parts count as
    their first value, and other text as the start of 1970."""
    digits = stamp if re.fullmatch(r"\d{4}(\d\d){0,5}", stamp) else "1970"
    try:
        return dt.datetime.strptime(digits + "00000101000000"[len(digits):], "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _captures(batches):
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            rows = []
            for n, record in enumerate(arc_records(unpacked(data))):
                body = record.pop("body")
                head, gap, payload = body.partition(b"\r\n\r\n") if body[:5] == b"HTTP/" else (b"", b"", body)
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{n}")
                rows.append(record | {"date": iso_date(record["date"]), "head": head + gap, "payload": payload,
                                      "digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
                                      "record_id": f"urn:uuid:{name}"})
                if len(rows) == 500:
                    yield pd.DataFrame(rows)
                    rows = []
            if rows:
                yield pd.DataFrame(rows)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row a capture of the ARC files in ``path``."""
    return read_binary(spark, path).mapInPandas(_captures, RECORD)


def header(head: Column, name: str) -> Column:
    """Value of an HTTP header; null if it is missing."""
    value = F.regexp_extract(F.decode(head, "ISO-8859-1"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _warc(batches):
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            base32 = lambda digest: "sha1:" + base64.b32encode(digest).decode()
            again = r.refers_to is not None
            block = r.head if again else r.head + r.payload
            kind = "revisit" if again else "response" if r.head else "resource"
            mime = "application/http; msgtype=response" if r.head else re.sub(r"[\r\n]", "", r.mime)
            lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{r.record_id}>", f"WARC-Date: {r.date}",
                     f"WARC-Target-URI: {r.url}", f"Content-Type: {mime}", f"WARC-Payload-Digest: {base32(bytes.fromhex(r.digest))}",
                     f"WARC-Block-Digest: {base32(hashlib.sha1(block).digest())}", f"WARC-Payload-Length: {r.payload_bytes}"]
            if re.fullmatch(r"[\d.]+|[\da-fA-F:]+", r.ip) and r.ip != "0.0.0.0":
                lines.append(f"WARC-IP-Address: {r.ip}")
            if again:
                lines += [f"WARC-Refers-To: <{r.refers_to}>", f"WARC-Profile: {PROFILE}"]
            if not r.complete:
                lines.append("WARC-Truncated: unspecified")
            lines.append(f"Content-Length: {len(block)}")
            out.append(gzip_member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
        yield pd.DataFrame({"data": out})


def write_warc(captures: DataFrame, out: str, rank: Column, record_id: Column | None = None) -> None:
    """Write ``captures``, the rows of ``read_arc``, as gzipped WARC files in
    the new folder ``out``.

    Of complete captures with equal payloads of at least ``REVISIT_BYTES``
    bytes, the one with the largest ``rank`` keeps the payload.  ``record_id``
    gives identifiers other than the made-up ones; they must be unique.
    Captures without HTTP headers become resources and are never revisits.
    """
    named = captures.withColumn("rank", rank)
    if record_id is not None:
        named = named.withColumn("record_id", record_id)
    large = (F.col("payload_bytes") >= REVISIT_BYTES) & F.col("complete") & (F.length("head") > 0)
    kept = (named.where(large).groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("kept"), F.count("*").alias("n"))
            .where("n > 1").select("digest", F.col("kept.record_id").alias("kept_id")))
    # Once written, its size is known: Spark shuffles the payloads to it only
    # if it is too large to broadcast.
    kept = materialize(kept, "copied-payloads")
    marked = named.join(kept, "digest", "left").withColumn(
        "refers_to", F.when(large & (F.col("kept_id") != F.col("record_id")), F.col("kept_id"))).drop("rank", "kept_id")
    write_binary(marked.mapInPandas(_warc, "data binary"), out)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by name in lower case, and block of each record of a WARC file."""
    at = 0
    while (start := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


def _read_warc(batches):
    for batch in batches:
        for data in batch["content"]:
            rows = []
            for headers, block in warc_records(unpacked(data)):
                http = headers["content-type"].startswith("application/http")
                head, gap, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                again = headers["warc-type"] == "revisit"
                if not again and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                rows.append({"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
                             "url": headers["warc-target-uri"], "date": headers["warc-date"], "digest": digest,
                             "payload_bytes": int(headers.get("warc-payload-length", len(payload))),
                             "refers_to": headers["warc-refers-to"].strip("<>") if again else None,
                             "head": head + gap, "payload": None if again else payload})
                if len(rows) == 500:
                    yield pd.DataFrame(rows)
                    rows = []
            if rows:
                yield pd.DataFrame(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row a record of the WARC files that ``write_warc`` wrote.  Payloads
    are checked against their digests; a revisit's payload is null."""
    return read_binary(spark, path).mapInPandas(
        _read_warc, "record_id string, record_type string, url string, date string, digest string, payload_bytes long, "
                    "refers_to string, head binary, payload binary")
