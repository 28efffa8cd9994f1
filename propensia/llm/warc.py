"""Web archives compressed record by record with a dictionary of their own.

Pages become WARC records.  Of pages with equal payloads, the one with the smallest id is
stored as a response and the others as revisits that refer to it.  A file begins with a
skippable frame that holds a Zstandard dictionary built from the file's first records;
every record is a frame of its own, so it can be read alone.

A null page has an empty payload.  Pages without an id are stored as responses.  Repeated
rows are repeated records: equal ids never refer to themselves.  A file with too few
records for a dictionary has none.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from propensia.llm.scratch import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Bytes of records at the start of a file from which its dictionary is built.
SAMPLE_BYTES = 2_000_000
#: Shorter payloads are stored again each time: a revisit would save nothing.
LEAST_SHARED = 100
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but names its size and digest."""
    revisit = refers_to is not None
    block = HTTP_HEADER + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", "".join((url or "about:blank").split())),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Payload-Length", len(payload)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too short samples
        return None


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns the stored list of files.

    ``folder`` is a URI on shared storage.  The list names only files of tasks that ended.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        waiting, size, compress, out, n = [], 0, None, None, 0

        def begin() -> None:
            nonlocal compress, out
            store, path = fs.FileSystem.from_uri(uri)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            out = store.open_output_stream(path, compression=None)
            shared = _dictionary(waiting)
            if shared:
                content = shared.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            compress = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True).compress
            for item in waiting:
                out.write(compress(item))

        for batch in batches:
            for page, url, html, digest, first in zip(batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["refers_to"]):
                item = record(page and int(page), url, (html or "").encode(), digest, first and int(first), date)
                n += 1
                if out:
                    out.write(compress(item))
                else:
                    waiting.append(item)
                    size += len(item)
                    if size >= SAMPLE_BYTES:
                        begin()
        if n:
            if not out:
                begin()
            out.close()
            yield pd.DataFrame({"file": [uri], "n_records": [n]})

    named = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest")
    )
    shared = named.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    known = named.join(shared.filter("n > 1").drop("n"), "digest", "left")
    # As text, since pandas would round large ids beside a null.
    ids = {"page_id": F.col("page_id").cast("string"), "refers_to": F.when(F.col("first") != F.col("page_id"), F.col("first")).cast("string")}
    return stored(known.withColumns(ids).drop("first").mapInPandas(write, "file string, n_records long"), "archives")


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and payload of each record of an archive, one at a time."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        magic, length = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
        shared = zstandard.ZstdCompressionDict(file.read(length)) if magic == DICTIONARY_FRAME else None
        file.seek(8 + length if shared else 0)
        stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True)
        held = b""
        while True:
            while b"\r\n\r\n" not in held and (more := stream.read(1 << 16)):
                held += more
            if not held:
                return
            head, _, held = held.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            wanted = int(fields["Content-Length"]) + 4
            parts, size = [held], len(held)
            while size < wanted:
                more = stream.read(max(1 << 16, wanted - size))
                if not more:
                    raise ValueError(f"{uri} ends inside a record")
                parts.append(more)
                size += len(more)
            held = b"".join(parts)
            block, held = held[: wanted - 4], held[wanted:]
            yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(files: DataFrame) -> DataFrame:
    """What the archives in column ``file`` say of each page; payloads are checked against their digests."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                rows = []
                for fields, payload in read_records(uri):
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {uri} doesn't match its digest")
                    page, first = (
                        int(name[10:-1]) if name.startswith("<urn:page:") else None
                        for name in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To", ""))
                    )
                    rows.append((page, int(fields["Payload-Length"]), digest, kind, first))
                made = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)
                yield made.astype({"page_id": "Int64", "refers_to": "Int64"})

    tasks = max(1, files.count())
    return files.select("file").repartition(tasks, "file").mapInPandas(read, RECORDS)
