"""Web archives in WARC form, compressed with Zstandard and a dictionary.

Each archive begins with a skippable frame that holds its dictionary, followed
by one compressed frame for each record, so a reader can decode any record
alone. A payload that was archived before is not stored again: its record is a
revisit that names the first one.

The reader also takes archives of other tools: any type of record, digests in
hex or base 32, frames that don't say their size and compressed dictionaries.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.files import read_files, write_files

DICTIONARY = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"  # a skippable frame without content may end an archive
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 16 << 20
REVISIT_BYTES = 100


def record(page: dict) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers alone."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Records as one archive, with a dictionary learned from the first of them
    if they are enough to learn from."""
    try:
        dictionary = zstandard.train_dictionary(16 << 10, [r[:4096] for r in records[:200]])
    except zstandard.ZstdError:
        dictionary = None
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    lead = b""
    if dictionary:
        data = dictionary.as_bytes()
        lead = DICTIONARY.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data
    return lead + b"".join(map(compress, records))


def frame_end(data: bytes, start: int) -> int:
    """Where the compressed frame at ``start`` ends: its blocks name their sizes."""
    at, last = start + zstandard.frame_header_size(data[start : start + 18]), False
    while not last:
        head = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum


def frames(data: bytes) -> Iterator[bytes]:
    """The decompressed content of each frame of an archive."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = (int.from_bytes(data[at + k : at + k + 4], "little") for k in (0, 4))
        if magic in SKIPPABLE:
            if magic == DICTIONARY and at == 0:
                content = data[8 : 8 + size]
                if content.startswith(FRAME):
                    content = reader.decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        else:
            end = frame_end(data, at)
            yield reader.decompressobj().decompress(data[at:end])
            at = end


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in rest)}


def has_digest(data: bytes, said: str) -> bool:
    """Whether ``data`` has the digest that a header names, such as ``sha1:`` and its
    value in hex or base 32. Digests of unknown algorithms are not checked."""
    name, _, value = said.partition(":")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name, data).digest()
    return value.lower() == found.hex() or value.rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _page(name: str) -> int | None:
    """The page that a record id names, if it is one of ours."""
    number = name.strip("<>").removeprefix("urn:page:")
    return int(number) if number.removeprefix("-").isdecimal() else None


def parse(data: bytes) -> dict:
    """A record's fields; raises ValueError if a header, a length or a digest is wrong.

    The payload is what follows the HTTP headers, or the whole block if there are none.
    It is kept as it was sent, and a payload sent in chunks or cut short is only checked
    against the length and the digest of its block.
    """
    head, parted, rest = data.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    if not parted or not version.startswith("WARC/1.") or not kind or not length.isdecimal():
        raise ValueError(f"not a WARC record: {head[:80]!r}")
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record of {len(rest) - 4} bytes says it has {length}")
    name, block, http = fields.get("warc-record-id", ""), rest[:-4], {}
    payload, said = block, fields.get("warc-payload-digest", "")
    if fields.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(top)[1]
    size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    if kind == "revisit":
        payload, digest = None, said.removeprefix("sha256:")
    else:
        digest = hashlib.sha256(payload).hexdigest()
        whole = "transfer-encoding" not in http and "warc-truncated" not in fields
        if whole and (size not in (None, len(payload)) or said != f"sha256:{digest}" and not has_digest(payload, said)):
            raise ValueError(f"payload of {name} does not match its length or digest")
        size = len(payload)
    if not has_digest(block, fields.get("warc-block-digest", "")):
        raise ValueError(f"block of {name} does not match its digest")
    return {
        "page_id": _page(name), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": _page(fields.get("warc-refers-to", "")),
        "payload_bytes": size, "payload_digest": digest, "payload": payload, "record_id": name,
    }


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for page in batch.to_pylist():
            held.append(record(page))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_pydict({"value": [archive(held)]})
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pydict({"value": [archive(held)]})


RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, record_id string"
RECORD_ROWS = pa.schema(
    [(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD.split(", ")]
)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"]:
            held, size = [], 0
            for frame in frames(data.as_py()):
                held.append(parse(frame))
                size += len(frame)
                if size >= 4 << 20:
                    yield pa.RecordBatch.from_pylist(held, RECORD_ROWS)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, RECORD_ROWS)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the least
    ``page_id`` is stored and the others revisit it. Null html is an empty
    payload. Pages without an id are stored in full and never revisited.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.lit(date).alias("date"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
    first = first.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to")
    pages = pages.join(first, "digest", "left").select("page_id", "url", "payload", "date", "digest", revisits)
    write_files(pages.mapInArrow(_archives, "value binary"), path, EMPTY_FRAME)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``. Raises if a record's headers,
    lengths or digests are wrong.

    ``payload_digest`` is the payload's SHA-256 in hex. Revisits have a null ``payload``
    and the size and digest that their headers name. ``page_id`` and ``refers_to`` are
    null for records that :func:`write_archives` did not make; ``record_id`` names these.
    """
    return read_files(spark, path, "*").mapInArrow(_records, RECORD)
