"""WARC archives in seekable Zstandard bundles.

A bundle is one complete ``.warc.zst`` file: records are grouped into independently compressed frames, followed by
a skippable frame with the seek table, so any reader can unpack the whole and a seeking one needs a single frame per
record. Bundles are rows of a table that Spark writes and commits, which works on every store and survives lost
executors; each row also maps its records' identifiers to frames and to offsets within them.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of the seekable Zstandard format: the skippable frame of the seek table, and the footer's last bytes.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 23
RECORD_ID = "urn:page:"

INDEX = "array<struct<record_id:string,frame:int,offset:long,length:long>>"
BUNDLES = f"bundle string, archive binary, records {INDEX}"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def with_revisits(pages: DataFrame, key: str, html: str, least_bytes: int) -> DataFrame:
    """Adds the payload's ``_digest`` and, where an equal payload has a smaller key, that key as ``_refers_to``.

    Payloads of fewer than ``least_bytes`` never refer. A null key refers to the others but is never referred to.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    hashed = pages.withColumns({"_payload": payload, "_digest": F.sha2(payload, 256)})
    long_enough = hashed.where(F.octet_length("_payload") >= least_bytes)
    first = long_enough.groupBy(F.col("_digest").alias("_same")).agg(F.min(key).alias("_first"))
    return hashed.join(first, F.col("_digest") == F.col("_same"), "left").withColumn(
        "_refers_to", F.when(~F.col(key).eqNullSafe(F.col("_first")), F.col("_first"))
    )


def warc_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record: the HTTP response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if pd.isna(key) else key}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    block = http.encode() + payload
    if not pd.isna(refers_to):
        block = http.encode()
        head["WARC-Type"] = "revisit"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    head["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


class Bundle:
    """Builds one bundle record by record."""

    def __init__(self) -> None:
        self.pack = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.open = bytearray()
        self.size = 0

    def add(self, record_id: str, record: bytes) -> None:
        place = {"frame": len(self.frames), "offset": len(self.open), "length": len(record)}
        self.index.append({"record_id": record_id, **place})
        self.open += record
        self.size += len(record)
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            self.frames.append(self.pack.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open = bytearray()

    def close(self) -> pd.DataFrame:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        archive = b"".join([*self.frames, struct.pack("<II", SKIPPABLE_MAGIC, len(table)), table])
        name = f"{hashlib.sha256(archive).hexdigest()[:32]}.warc.zst"
        return pd.DataFrame({"bundle": [name], "archive": [archive], "records": [self.index]})


def seek_table(archive: bytes) -> list[tuple[int, int]]:
    """The start and compressed size of every frame, from the bundle's last bytes alone."""
    count, _, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    sizes = [a for a, _ in struct.iter_unpack("<II", archive[-9 - 8 * count : -9])]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def read_record(archive: bytes, frame: int, offset: int, length: int) -> bytes:
    """One record of a bundle; only its frame is unpacked."""
    start, size = seek_table(archive)[frame]
    return zstandard.ZstdDecompressor().decompress(archive[start : start + size])[offset : offset + length]


def parse_record(record: bytes) -> dict:
    """A record's fields; a response's length and digest are those of the payload itself, which must match."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    given, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(rest), hashlib.sha256(rest).hexdigest()) != (size, given):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_digest": given,
        "payload_bytes": size,
    }


def bundle_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100
) -> DataFrame:
    """Bundles with a record for every row of ``pages``: ``bundle`` (name), ``archive`` and ``records``.

    Of equal payloads of at least ``least_bytes``, the one with the smallest key is a response and the others
    revisit it. Null HTML is an empty payload; repeated rows give repeated records. The frame is to be written once
    and read from there: recomputing it may deal records to other bundles.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(pages.select(key, url, html), key, html, least_bytes).select(
        F.col(key).cast("string"), url, "_payload", "_digest", F.col("_refers_to").cast("string")
    )

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle()
        for batch in batches:
            for name, address, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                record = warc_record(name, address, bytes(payload), digest, refers_to, date)
                bundle.add(f"{RECORD_ID}{'' if name is None else name}", record)
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = Bundle()
        if bundle.size:
            yield bundle.close()

    return rows.mapInPandas(bundled, BUNDLES)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """The fields of every record in the archives, found by the bundles' own indexes and checked on the way."""

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, records in zip(batch["archive"], batch["records"]):
                unpack, frames, opened, frame = zstandard.ZstdDecompressor(), seek_table(archive), -1, b""
                found = []
                for at in records:
                    if at["frame"] != opened:
                        opened = at["frame"]
                        start, size = frames[opened]
                        frame = unpack.decompress(archive[start : start + size])
                    found.append(parse_record(frame[at["offset"] : at["offset"] + at["length"]]))
                yield pd.DataFrame(found)

    return bundles.select("archive", "records").mapInPandas(unpacked, RECORDS)
