"""WARC archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each holding several whole
WARC records, and a seek table of the frames in a skippable frame at its end.
Any Zstandard tool unpacks a bundle to a plain WARC file. The index maps each
record to its bundle, frame and place in the unpacked frame, so a reader
unpacks only the frames that it needs. A payload stored once is not repeated:
other records with the same payload refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.storage import open_file, stored, write_file
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

FRAME = 256 << 10  # bytes of records in a frame, unless one record has more
# Magic numbers of the seekable Zstandard format: skippable frame and seek table.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, frame_offset long, frame_size long, record_offset long, record_size long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    return int(urn[10:-1]) if len(urn) > 11 else None


def warc_record(page: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the record holding the payload."""
    payload, refers_to = page["payload"], page["refers_to"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['size']}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_urn(page['page_id'])}", f"WARC-Date: {date}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"]))
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_urn(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": None if response else _page_id(fields["WARC-Refers-To"]),
            "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
            "payload_digest": digest, "payload": payload if response else None}


def plan_records(pages: DataFrame, least: int = 0) -> DataFrame:
    """Pages with payload, digest and ``refers_to``: the page whose record holds the same payload.

    Of pages with equal payloads of at least ``least`` bytes, the largest
    page_id keeps the payload (refers_to is NULL). Rows repeating that page_id
    keep it too. Pages without page_id refer to others, but are never referred
    to. A NULL html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumns(
                            {"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    holders = (rows.select("page_id", "digest", "size").groupBy("digest", "size")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .filter((F.col("n") > 1) & (F.col("size") >= least)).drop("size", "n"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(holders, "digest", "left").withColumn("refers_to", other).drop("holder")


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every row (page_id, url, html) to bundles below a folder; returns the records' index."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches):
        places, frames = [], []

        def content():
            packer = zstandard.ZstdCompressor(level=3)
            frame, held, at = [], 0, 0

            def packed():
                data = packer.compress(b"".join(frame))
                frames.append((at, len(data), held))
                return data

            for page in (p for batch in batches for p in batch.to_pylist()):
                record = warc_record(page, date)
                places.append((page["page_id"], len(frames), held, len(record)))
                frame.append(record)
                held += len(record)
                if held >= FRAME:
                    yield (data := packed())
                    frame, held, at = [], 0, at + len(data)
            if frame:
                yield packed()
            table = b"".join(struct.pack("<II", size, unpacked) for _, size, unpacked in frames)
            yield (struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                   + struct.pack("<IBI", len(frames), 0, _SEEKABLE))

        path = write_file(folder, ".warc.zst", content())
        for i in range(0, len(places), 10_000):
            rows = [(page, path, *frames[f][:2], at, size) for page, f, at, size in places[i:i + 10_000]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if k == 1 else pa.int64()) for k, c in enumerate(zip(*rows))],
                [c.split()[0] for c in INDEX.split(", ")])

    columns = ["page_id", "url", "payload", "size", "digest", "refers_to"]
    return stored(plan_records(pages, least).select(*columns).mapInArrow(written, INDEX), "warc_index")


def seek_table(path: str) -> list[tuple[int, int]]:
    """(packed, unpacked) size of each frame of a bundle."""
    with open_file(path) as f:
        n, _, mark = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if mark != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        return list(struct.iter_unpack("<II", f.read_at(8 * n, f.size() - 9 - 8 * n)))


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point to; each frame is read and unpacked once."""
    def read(batches):
        for frame in (r for batch in batches for r in batch.to_pylist()):
            with open_file(frame["path"]) as f:
                data = zstandard.ZstdDecompressor().decompress(f.read_at(frame["frame_size"], frame["frame_offset"]))
            rows = [parse_record(data[r["record_offset"]:r["record_offset"] + r["record_size"]])
                    for r in frame["records"]]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in RECORDS.split(", "))])
    frames = index.groupBy("path", "frame_offset", "frame_size").agg(
        F.collect_list(F.struct("record_offset", "record_size")).alias("records"))
    # Index rows are short but stand for whole frames, so they are dealt to all tasks, whatever their own size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frames.repartition(tasks, F.xxhash64("path", "frame_offset")).mapInArrow(read, RECORDS)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page is recorded in the archives written from all pages, read back from them."""
    index = write_archives(read_table(spark, tables_dir, "pages"), work_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
