"""Web archives (WARC) in Zstandard: write pages as records, read and check them again.

An archive opens with a skippable frame that holds a compression dictionary;
each record is a frame of its own, so a damaged record spoils no other.

Spark's text writer stores the frames, on whatever file system the path names
and with the usual commit of finished tasks.  It ends every row with a
separator, for which an empty skippable frame serves: decoders pass over it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
# An archive is full at either limit; it may exceed the bytes, compressed, by its first pages and one more.
RECORDS_PER_ARCHIVE = 5_000
BYTES_PER_ARCHIVE = 64 << 20
# The dictionary of an archive is trained on the start of its first pages.
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 256
SAMPLE_BYTES = 16 << 10
HELD_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = ("archive string, page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, payload binary")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["revisit"]
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    if not revisit:
        block += payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: {_page_uri(page['page_id'])}", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        headers.append("WARC-Target-URI: " + "".join(page["url"].splitlines()))
    if revisit:
        headers += [f"WARC-Refers-To: {_page_uri(page['refers_to'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(pages: list[dict]) -> bytes:
    samples = [page["payload"][:SAMPLE_BYTES] for page in pages if page["payload"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples: use their bytes as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _first_pages(pages: Iterator[dict], most: int) -> list[dict]:
    """The next pages, at most ``most`` and not many bytes."""
    taken, held = [], 0
    for page in islice(pages, most):
        taken.append(page)
        held += len(page["payload"])
        if held >= HELD_BYTES:
            break
    return taken


def _frames(date: str, records_per_archive: int, bytes_per_archive: int):
    """Turn pages into frames: a dictionary, then as many records as an archive holds, and so on.

    Files are cut by their number of rows, so an archive that is full by its
    bytes gets empty rows for the records it lacks.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for batch in batches for small in range(0, batch.num_rows, 64)
                 for row in batch.slice(small, 64).to_pylist())
        while sample := _first_pages(pages, min(SAMPLE_PAGES, records_per_archive)):
            dictionary = _dictionary(sample)
            encoder = zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
            out = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
            records = size = 0
            while records < len(sample) or (records < records_per_archive and size < bytes_per_archive):
                page = sample[records] if records < len(sample) else next(pages, None)
                if page is None:
                    break
                out.append(encoder.compress(_record(page, date)))
                records += 1
                size += len(out[-1])
                if len(out[-1]) > 1 << 20 or len(out) >= 256:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                    out = []
            out += [b""] * (records_per_archive - records)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
    return write


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_archive: int = RECORDS_PER_ARCHIVE, bytes_per_archive: int = BYTES_PER_ARCHIVE) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Of equal payloads of at least ``smallest_revisit`` bytes, the page with the
    smallest id is stored as a response and the others as revisits that refer
    to it; rows that repeat the smallest id are all responses.  A null page is
    an empty payload, a null url is left out, and a page without an id is a
    revisit only of a page with one.  An empty table makes no archive.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.struct(F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n")))
    first = (rows.where(F.col("digest.n") >= smallest_revisit).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"))
    chosen = rows.join(first.drop("pages"), "digest", "left").select(
        "page_id", "url", "payload", "refers_to",
        F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(),
                   F.lit(False)).alias("revisit"))
    frames = chosen.mapInArrow(_frames(date, records_per_archive, bytes_per_archive), "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME)
     .option("maxRecordsPerFile", records_per_archive + 1).text(path))


def _decode_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record frame, decoded with the archive's own dictionary."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not open with a dictionary frame")
    dictionary = bytes(archive[8:8 + size])
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    at = 8 + size
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, start, out = decoder.decompressobj(), at, []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError(f"the record at byte {start} is cut off")
            piece = archive[at:at + (64 << 10)]
            out.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield start, b"".join(out)


def _parse(record: bytes) -> dict:
    """Headers and payload of a record, after checking its version, lengths and digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("no WARC header")
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, its header says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    stated = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != stated
                               or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("the payload does not match its length and digest")
    return {"page_id": _page_id(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "record_type": kind, "refers_to": _page_id(headers.get("WARC-Refers-To")), "payload_bytes": stated,
            "payload_digest": digest, "payload": payload if kind == "response" else None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for at, record in _decode_frames(memoryview(content.as_buffer())) if content.as_buffer().size else ():
                try:
                    rows.append({"archive": path} | _parse(record))
                except (ValueError, KeyError) as error:
                    raise ValueError(f"{path}, record at byte {at}: {error}") from error
                held += len(record)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives of a folder: one row per record, with its headers and payload.

    A record with a wrong header, length or digest is an error that names the
    archive and the byte.  The payload of a revisit is null; its size and
    digest are those of the page.  A folder without records gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, _RECORD)
