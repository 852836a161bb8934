"""Web archives (WARC 1.1) in zstandard files.

An archive starts with a skippable frame that holds a compression dictionary.
After it each record is one frame.  The reader loads the dictionary from the
archive itself, decodes frame by frame and checks each record's version line,
required fields, length and payload digest.

Pages with equal payloads are stored once: the page with the largest id is a
``response`` record, the others are ``revisit`` records that refer to it and
hold the response's header only.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.files import new_file_name, open_folder
from vendora.llm.words import released
from vendora.scratch import materialize

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is trained on at most so many pages of at most so many bytes.
SAMPLE_PAGES = 500
SAMPLE_BYTES = 1 << 17
DICTIONARY_BYTES = 1 << 16
READ_BYTES = 1 << 17
#: Records are handed to Spark in batches of about so many payload bytes.
BATCH_BYTES = 1 << 23

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

#: Field names in the spelling used here; archives may write them in any case.
FIELD_NAMES = {name.lower(): name for name in (*REQUIRED, "WARC-Target-URI", "WARC-Refers-To", "WARC-Payload-Digest", "Content-Type")}

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


class DamagedArchive(ValueError):
    """An archive breaks the format."""


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """One record: version line, named fields, the block and two line ends."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields and the block of one record, after checking its form and length."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    named = (line.partition(":") for line in lines if ":" in line)
    fields = {FIELD_NAMES.get(name.lower(), name): value.strip() for name, _, value in named}
    if not gap or not version.startswith("WARC/1.") or any(name not in fields for name in REQUIRED):
        raise DamagedArchive(f"not a WARC record: {head[:80]!r}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise DamagedArchive(f"{fields['WARC-Record-ID']} should have {length} bytes and has {len(rest) - 4}")
    return fields, rest[:length]


def split_payload(fields: dict[str, str], block: bytes) -> tuple[bytes, int]:
    """A record's payload and the size it should have: what follows an HTTP header, or the whole block."""
    if not fields.get("Content-Type", "").startswith("application/http"):
        return block, len(block)
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return payload, int(sizes[-1]) if sizes else len(payload)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_records(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a repeated payload the largest page_id that has it, else NULL.

    ``pages`` has page_id, url and html; a NULL html is an empty payload.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("same"))
    latest = materialize(digests.groupBy("same").agg(F.max("page_id").alias("latest")), "payload-owners")
    joined = pages.withColumn("same", F.sha1("html")).join(latest, "same")
    return joined.select("page_id", "url", "html", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; empty if there are too few.

    It changes the size of the archives, never what is read from them.
    """
    short = pages.filter(F.octet_length("html") <= SAMPLE_BYTES).select("html").limit(SAMPLE_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in short.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record for each page and return the archives' names and record counts.

    ``date`` is the time of capture, such as ``2024-05-01T00:00:00Z``.  Page ids
    become record ids.  Characters that a header line can't hold are escaped in
    the address, and a page without one gets its record id as address.
    """
    dictionary = train_dictionary(pages)
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_system, own_root = open_folder(folder)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        file, records = new_file_name(".warc.zst"), 0
        # records are compressed one by one here; the stream itself must not compress them again
        with own_system.open_output_stream(f"{own_root}/{file}", compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in released(batches):
                for page, url, html, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    payload = html.encode()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                    fields = {
                        "WARC-Type": "response" if original is None else "revisit",
                        "WARC-Record-ID": f"<urn:page:{page}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else f"urn:page:{page}",
                        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                        "Content-Type": "application/http; msgtype=response",
                    }
                    if original is not None:
                        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": SAME_PAYLOAD}
                    block = http.encode() + (payload if original is None else b"")
                    out.write(compressor.compress(format_record(fields, block)))
                    records += 1
        yield pa.RecordBatch.from_pydict({"file": [file], "records": [records]})

    listing = page_records(pages).mapInArrow(write, "file string, records long")
    return materialize(listing, "archive-list")


def read_frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each frame of a zstandard file, with the dictionary of a leading skippable frame."""
    head, shared = stream.read(8), None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", head[4:])[0]
        raw, head = stream.read(size), b""
        if len(raw) != size:
            raise DamagedArchive("the dictionary is cut off")
        if raw[:4] == zstandard.FRAME_HEADER:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        shared = zstandard.ZstdCompressionDict(raw)
    decompressor, waiting = zstandard.ZstdDecompressor(dict_data=shared), head
    while waiting or (waiting := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise DamagedArchive("the last record is cut off")
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def read_archives(spark: SparkSession, folder: str, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the listed archives of ``folder``, one row for each record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose own payload is NULL.  Without ``payloads`` all are left out
    after they have been checked.  A damaged record raises ``DamagedArchive``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        names = [f.strip().split(" ")[0] for f in RECORD_SCHEMA.split(",")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in released(batches):
            for file, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, held, seen = [], 0, 0
                with system.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for record in read_frames(stream):
                        fields, block = parse_record(record)
                        payload, size = split_payload(fields, block)
                        whole = fields["WARC-Type"] != "revisit"
                        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or (payload_digest(payload) if whole else None)
                        if whole and (len(payload) != size or payload_digest(payload) != digest):
                            raise DamagedArchive(f"the payload of {fields['WARC-Record-ID']} doesn't match its header")
                        rows.append((
                            fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"),
                            fields.get("WARC-Refers-To", "").strip("<>") or None, digest, size,
                            payload if whole and payloads else None,
                        ))
                        held, seen = held + len(record), seen + 1
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, held = [], 0
                if seen != records:
                    raise DamagedArchive(f"{file} should have {records} records and has {seen}")
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = archives.select("file", "records").filter("records > 0")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)
