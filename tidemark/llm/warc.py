"""Web archives in WARC format, compressed with Zstandard, written and read by Spark.

Each task writes one archive: a skippable frame with the dictionary first, then a frame
per record. Spark's text writer carries the bytes, so archives go to any store that Spark
can write to and only finished tasks leave files; an empty skippable frame, which readers
pass over, serves as its line separator.

Pages with equal payloads are stored once. The others become revisit records that point
to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DICTIONARY = b"\x5d\x2a\x4d\x18"
#: An empty skippable frame; all its bytes are ASCII.
_SEPARATOR = "\x50\x2a\x4d\x18\0\0\0\0"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FEED = 1 << 16


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    block = _HTTP + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_frames(archive: bytes) -> Iterator[bytes]:
    """Records of an archive, decompressed one frame at a time."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if data[at + 1:at + 4] == b"\x2a\x4d\x18" and data[at] >> 4 == 5:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if at == 0 and data[:4] == _DICTIONARY:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8:end])))
            at = end
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(data[at:at + _FEED]))
            at = min(len(data), at + _FEED)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record, after a check of its form, length and digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    if not version.startswith("WARC/1.") or block[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('WARC-Record-ID')} has a wrong form or length")
    payload = block[:size].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != "sha1:" + payload_digest(payload):
        raise ValueError(f"record {headers['WARC-Record-ID']} has a wrong digest")
    return headers, payload


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", sample_rows: int = 200) -> None:
    """Write ``pages`` (``page_id`` unique, ``url``, ``html``) as archives below ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is stored and the others revisit it. A null ``html`` is an empty payload. A
    page without a ``page_id`` is stored itself; repeated rows give a record each.
    The dictionary is trained on ``sample_rows`` pages; where they are too few or too
    short for one, archives have none."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    equal = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("sha"))
    stored = equal.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = equal.join(stored, "sha").where("page_id != refers_to").select("page_id", "refers_to").dropDuplicates(["page_id"])
    starts = pages.select("page_id", "url", F.substring("html", 1, 1 << 14).alias("html")).limit(sample_rows)
    samples = [make_record(row.page_id, row.url, row.html.encode("utf-8", "surrogatepass"), None, date) for row in starts.collect()]
    try:
        dictionary = zstandard.train_dictionary(1 << 14, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        dictionary = b""

    def archive(batches):
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, first = zstandard.ZstdCompressor(level=3, dict_data=known), bool(dictionary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                frames = [writer.compress(make_record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"), r["refers_to"], date)) for r in batch.slice(at, 256).to_pylist()]
                if first and frames:
                    frames.insert(0, _DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary)
                    first = False
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    frames = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(archive, "value binary")
    frames.select(F.col("value").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``: ``page_id, url, payload_bytes,
    payload_digest, record_type, refers_to`` and ``payload`` (null for revisits). The
    length and digest are those of the full payload. Fails on a damaged record."""

    def parse(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in read_frames(archive.as_buffer()):
                    headers, payload = parse_record(record)
                    own, other = (int(x[len("<urn:page:"):-1]) if x and x != "<urn:page:None>" else None for x in (headers["WARC-Record-ID"], headers.get("WARC-Refers-To")))
                    rows.append((own, headers.get("WARC-Target-URI"), int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"][5:], headers["WARC-Type"], other,
                                 payload if other is None else None))
                    if len(rows) == 256:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(
        parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
