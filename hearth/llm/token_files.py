"""Token ids as length-delimited binary records with an offset index.

A record is: the length of its data as 8 bytes, the masked CRC-32 of these 8
bytes, the data, and the masked CRC-32 of the data; numbers are little-endian.
The data is one flag byte (1: the document has an id), the id as 8 bytes and the
token ids as 2 bytes each. A masked checksum is the CRC turned right by 15 bits
plus a constant, so that checksums of data that holds checksums stay useful.

Files follow each other in ascending document order. The index has one row per
record with its file, byte offset and length, so that a reader can fetch records
in any order. Every attempt of a task writes a file of its own, and only the
files that the index names count: one that a lost executor left behind is never
read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.tokens import ENCODE_BYTES, encoder, tokenizer_path
from hearth.llm.words import slices
from hearth.session import fresh_folder

_END = b"\0\0"  # the id that ends a document, 0
_HEAD, _DATA, _SUM = "<QI", "<Bq", "<I"
_HEAD_SIZE, _DATA_SIZE, _SUM_SIZE = map(struct.calcsize, (_HEAD, _DATA, _SUM))
_WRITE_BYTES = 1 << 20
_INDEX = pa.schema([("id", pa.int64()), ("part", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                    ("length", pa.int64()), ("n_tokens", pa.int64())])
#: Files hold about so many documents, or more where that gave each partition of the
#: shuffle more than a few files.
DOCUMENTS_A_FILE = 5_000
FILES_A_PARTITION = 4
_NO_ID = -(1 << 63)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """``data`` as one record."""
    length = struct.pack("<Q", len(data))
    return length + struct.pack(_SUM, masked_crc(length)) + data + struct.pack(_SUM, masked_crc(data))


def read_records(stream, path: str = "") -> Iterator[bytes]:
    """The data of each record of an open file; raises ValueError where a length
    or checksum is wrong."""
    while head := stream.read(_HEAD_SIZE):
        if len(head) < _HEAD_SIZE or masked_crc(head[:8]) != struct.unpack(_HEAD, head)[1]:
            raise ValueError(f"damaged record length in {path}")
        size = struct.unpack(_HEAD, head)[0]
        data, check = stream.read(size), stream.read(_SUM_SIZE)
        if len(data) < size or len(check) < _SUM_SIZE or masked_crc(data) != struct.unpack(_SUM, check)[0]:
            raise ValueError(f"damaged record in {path}")
        yield data


def _open(path: str, mode: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_output_stream(inner, buffer_size=_WRITE_BYTES) if mode == "w" else store.open_input_stream(
        inner, buffer_size=_WRITE_BYTES)


def _file_bounds(ids: DataFrame) -> np.ndarray:
    """Ids that cut the rows into files of about equal numbers of documents."""
    partitions = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = min(-(-ids.count() // DOCUMENTS_A_FILE), FILES_A_PARTITION * partitions)
    if files < 2:
        return np.zeros(0, np.int64)
    shares = [k / files for k in range(1, files)]
    return np.array(ids.select(F.percentile_approx(F.coalesce("id", F.lit(_NO_ID)), shares, 10 * max(files, 1000))).first()[0])


def encoded_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(file, id, tokens) of every row of ``docs``; tokens are the ids of its text as
    little-endian 16-bit numbers, and files follow each other in ascending id order."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bounds = _file_bounds(rows.select("id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(tokenizer)
        try:
            for batch in slices(batches, "text", ENCODE_BYTES):
                tokens, ends = encoding.encode(batch.column(1))
                data = [None, pa.py_buffer((ends * 2).astype("<i4")), pa.py_buffer(tokens.astype("<u2"))]
                tokens = pa.Array.from_buffers(pa.binary(), batch.num_rows, data)
                ids = batch.column(0).fill_null(_NO_ID).to_numpy()
                file, last = (np.searchsorted(bounds, ids, side) for side in ("left", "right"))
                # An id that fills whole files may go to any of them.
                for k in np.flatnonzero(file < last):
                    file[k] += zlib.crc32(tokens[k].as_buffer()) % (last[k] - file[k] + 1)
                yield pa.RecordBatch.from_arrays([pa.array(file), batch.column(0), tokens], ["file", "id", "tokens"])
        finally:
            # The process goes on to other tasks, which need the memory.
            encoding.forget()
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(encode, "file long, id long, tokens binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, end it with id 0 and write the files to ``folder``;
    returns the offset index, stored below it.

    Documents come in ascending id order, null ids first; repeated rows are
    repeated records, and a null or empty text is a record with the end id alone.
    Texts are encoded where they are read, and only their ids are shuffled and sorted.
    """
    rows = encoded_texts(docs, tokenizer, id_col, text_col).repartition("file").sortWithinPartitions("file", "id")
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, at, stream = None, "", 0, None
        for batch in batches:
            index = []
            for file, key, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if file != part:
                    if stream:
                        stream.close()
                    part, path, at = file, f"{folder}/{file:08d}-{uuid.uuid4().hex}.rec", 0
                    stream = _open(path, "w")
                data = tokens.as_py() + _END
                record = frame(struct.pack(_DATA, key is not None, key or 0) + data)
                stream.write(record)
                index.append((key, part, path, at, len(record), len(data) // 2))
                at += len(record)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*index), _INDEX.types)], schema=_INDEX)
        if stream:
            stream.close()

    schema = "id long, part long, file string, offset long, length long, n_tokens long"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, checksums: bool = False) -> DataFrame:
    """(id, start, n_tokens, tokens) of every record of the files that ``index``
    names; start counts the ids of all records before it, tokens are the ids as
    little-endian 16-bit numbers.

    With ``checksums`` each record has ``ids_crc32`` (see ``with_checksums``) instead
    of its ids. They are summed in the process that reads the file: a second pass
    over the rows would keep another Python process per task and send it all ids.
    """
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    # One row a file; the running sum says how many ids the files before it hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    files = files.repartition(max(2, index.rdd.getNumPartitions()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with _open(path, "r") as stream:
                    rows, size = [], 0
                    for data in read_records(stream, path):
                        has_id, key = struct.unpack_from(_DATA, data)
                        tokens = data[_DATA_SIZE:]
                        rows.append((key if has_id else None, at, len(tokens) // 2, tokens))
                        at, size = at + len(tokens) // 2, size + len(tokens)
                        if size > _WRITE_BYTES:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    def read_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(with_checksums, read(batches))

    last = "ids_crc32 long" if checksums else "tokens binary"
    return files.mapInArrow(read_and_sum if checksums else read, f"id long, start long, n_tokens long, {last}")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)],
                                      ["id", "start", "n_tokens", "tokens"])


def with_checksums(records: pa.RecordBatch) -> pa.RecordBatch:
    """``records`` with ``ids_crc32``, the CRC-32 of their ids as little-endian
    32-bit numbers, instead of the ids."""
    sums = [zlib.crc32(np.frombuffer(t.as_buffer(), "<u2").astype("<u4")) for t in records.column(3)]
    return pa.RecordBatch.from_arrays([*records.columns[:3], pa.array(sums, pa.int64())],
                                      ["id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder, read them back
    and return where each document's ids lie and their checksum."""
    spark = docs.sparkSession
    index = write_token_files(docs, fresh_folder(spark, "tokens"), tokenizer or tokenizer_path())
    return read_token_files(index, checksums=True).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents below ``root``, read back."""
    return token_file_digests(spark.read.parquet(f"{root}/documents.parquet"))
