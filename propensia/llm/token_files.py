"""Binary token files in which single documents can be read.

A file holds one zstandard frame per document, with its token ids as little-endian
unsigned integers of 16 or 32 bits, and ends with a seek table: a skippable frame that
lists each frame's compressed size, content size and checksum.  Another skippable frame
before it lists the documents' ids and the width of their token ids.  Any zstandard reader
can unpack the whole file; ``read_ids`` unpacks only the documents asked for.
``read_index`` makes a table of all documents and their places from the files alone.

Documents are written in ascending order of their id, nulls first.  A null text has only
the end token.  Repeated ids are written one by one.  An empty table gives no files and
an empty index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.encoding import encoder
from propensia.llm.scratch import stored

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
#: place: order of the file; frame_at, frame_bytes: the frame's place in it; id_bytes: 2 or 4.
INDEX = "doc_id long, nameless boolean, place int, file string, frame_at long, frame_bytes long, checksum long, id_bytes int, start long, n_tokens long"
#: What a file says of a document: its id, whether that is null, and the bytes of a token id.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("nameless", "?"), ("id_bytes", "u1")])


class FrameWriter:
    """Writes frames to one file and the seek table at its end."""

    def __init__(self, uri: str, level: int):
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=level, write_checksum=True).compress
        self.table: list[bytes] = []

    def write(self, content: bytes) -> None:
        frame = self.compress(content)
        self.out.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self, documents: np.ndarray) -> None:
        footer = struct.pack("<IBI", len(self.table), CHECKSUMS, SEEKABLE)
        for body in (documents.tobytes(), b"".join(self.table) + footer):
            self.out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        self.out.close()


def seek_table(file: bytes) -> list[tuple[int, int, int, int]]:
    """Place, size, content size and checksum of every frame, from the end of a file's bytes."""
    n, flags, magic = struct.unpack("<IBI", file[-9:])
    if magic != SEEKABLE or not flags & CHECKSUMS:
        raise ValueError("not a file with a seek table of frame checksums")
    rows = list(struct.iter_unpack("<III", file[-9 - 12 * n : -9]))
    places = np.cumsum([0, *(row[0] for row in rows)])
    return [(int(at), *row) for at, row in zip(places, rows)]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int | None, text: str = "text", key: str = "doc_id", level: int = 3
) -> DataFrame:
    """Encode every text, write the files to ``folder`` and return a table of them: place, file.

    ``folder`` is a URI on shared storage.  A task that is run again writes a new file, and
    the table names only the files of tasks that ended, so lost executors leave at worst
    unused files.
    """
    from pyspark import TaskContext

    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, documents = None, []
        uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.zst"
        for batch in batches:
            writer = writer or FrameWriter(uri, level)
            made = np.zeros(len(batch), DOCUMENT)
            made["doc_id"], made["nameless"] = batch["doc"], batch["nameless"]
            for row, raw in enumerate(encoder(tokenizer).encode(batch["text"])):
                ids = np.frombuffer(raw + end, "<u4")
                width = made["id_bytes"][row] = 4 if len(ids) and ids.max() > 0xFFFF else 2
                writer.write(ids.astype(f"<u{width}").tobytes())
            documents.append(made)
        if writer:
            writer.close(np.concatenate(documents))
            yield pd.DataFrame({"place": [TaskContext.get().partitionId()], "file": [uri]})

    chosen = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc")
    # Without nulls, ids reach Python as whole numbers.
    named = chosen.select(F.coalesce("doc", F.lit(0)).alias("doc"), F.col("doc").isNull().alias("nameless"), "text")
    return stored(named.mapInPandas(write, "place int, file string"), "token-files")


def read_index(files: DataFrame) -> DataFrame:
    """The stored index of ``files`` (place, file): a row for each document, read from the files' last two frames.

    ``start`` counts the token ids of all documents before.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, uri in zip(batch["place"], batch["file"]):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    n = struct.unpack("<IBI", file.read_at(9, file.size() - 9))[0]
                    size = n * (DOCUMENT.itemsize + 12) + 8 + 9  # the documents, a frame's head, and the seek table
                    tail = file.read_at(size, file.size() - size)
                made = pd.DataFrame(np.frombuffer(tail, DOCUMENT, n))
                made["frame_at"], made["frame_bytes"], content, made["checksum"] = np.array(seek_table(tail), np.int64).reshape(-1, 4).T
                made["n_tokens"] = content // made["id_bytes"]
                made["start"] = made["n_tokens"].cumsum() - made["n_tokens"]
                yield made.assign(place=place, file=uri)

    # A task for each file.
    n_files = files.agg(F.coalesce(F.max("place") + 1, F.lit(1))).first()[0]
    index = stored(files.repartitionById(n_files, "place").mapInPandas(read, INDEX), "token-index")
    totals = index.groupBy("place").agg(F.sum("n_tokens").alias("in_file"))
    before = totals.select("place", F.expr("sum(in_file) OVER (ORDER BY place) - in_file").alias("before"))
    return (
        index.join(before, "place")
        .withColumns({"start": F.col("start") + F.col("before"), "doc_id": F.when(~F.col("nameless"), F.col("doc_id"))})
        .drop("before", "place", "nameless")
    )


def read_ids(file: Column, frame_at: Column, frame_bytes: Column, checksum: Column, id_bytes: Column) -> Column:
    """The token ids of documents named by index columns, as little-endian unsigned 32-bit integers.

    Only the frames asked for are read and unpacked, and their checksums are compared.
    """

    @F.pandas_udf("binary")
    def read(file: pd.Series, at: pd.Series, size: pd.Series, checksum: pd.Series, width: pd.Series) -> pd.Series:
        unpack, found, opened = zstandard.ZstdDecompressor().decompress, [], (None, None)
        for uri, place, length, expected, step in zip(file, at, size, checksum, width):
            if opened[0] != uri:
                store, path = fs.FileSystem.from_uri(uri)
                opened = (uri, store.open_input_file(path))
            content = unpack(opened[1].read_at(length, place))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != expected:
                raise ValueError(f"checksum mismatch at byte {place} of {uri}")
            found.append(np.frombuffer(content, f"<u{step}").astype("<u4").tobytes())
        return pd.Series(found, dtype=object)

    return read(file, frame_at, frame_bytes, checksum, id_bytes)


def crc32(content: Column) -> Column:
    """Unsigned CRC-32 of binary values."""

    @F.pandas_udf("long")
    def sums(values: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(value) for value in values], dtype="int64")

    return sums(content)
