"""Write documents as token ids in length-delimited binary records, and read them back.

A record is

    length of the data    8 bytes, little-endian
    checksum of those 8   4 bytes
    data                  the ids, 2 bytes each, or 4 for a vocabulary over 65,536
    checksum of the data  4 bytes

where a checksum is the CRC-32 rotated right by 15 bits plus 0xA282EAD8, so that
a checksum of data that holds checksums stays meaningful. Records lie in key order, or another
that is asked for, across the files. A separate index table has each record's file, offset and length,
so readers can fetch records in any order without scanning.
"""

from __future__ import annotations

import math
import re
import struct
import sys
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendgraph.llm.shared_files import open_file, write_new
from friendgraph.llm.token_counts import byte_letters, read_tokenizer
from friendgraph.session import fresh_path

TEXT_BYTES_PER_FILE = 24 << 20
PIECES_KEPT = 800_000
BUFFER_BYTES = 4 << 20
INDEX = "file_no int, file string, id bigint, offset bigint, length bigint, before bigint, n_tokens bigint"
DIGEST = "id bigint, file string, offset bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))])


def unframe(record: bytes) -> bytes:
    """The data of one record; an error if its length or a checksum does not fit."""
    length, data = record[:8], record[12:-4]
    if (struct.unpack("<Q", length)[0] != len(data) or struct.unpack("<I", record[8:12])[0] != masked_checksum(length)
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(data)):
        raise ValueError("a record of token ids is damaged")
    return data


class PieceEncoder(dict):
    """Encodes texts piece by piece and keeps the ids of pieces already seen.

    The cuts fall where the tokenizer itself always cuts: between a blank and what
    precedes it, and between a letter and a punctuation mark that follows. So each
    distinct piece needs the tokenizer once, and the joined ids are those of the text.
    """

    SPLIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[ \n.,;:!?|*#$%&])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
    WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def pack(self, ids: list[int]) -> bytes:
        packed = array("H" if self.dtype.itemsize == 2 else "I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def __missing__(self, piece: str) -> bytes:
        if self.WORD.fullmatch(piece):
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = self.pack(ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian integers."""
        if len(self) > PIECES_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, self.SPLIT.findall(text)))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> PieceEncoder:
    """The worker's encoder, kept with its pieces from task to task."""
    return PieceEncoder(tokenizer)


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, key: str = "doc_id",
                  text: str = "text", order: list[Column] | None = None) -> DataFrame:
    """Encode all texts, with `end_id` after each, into files below `folder`; returns the stored index.

    Index columns: file_no (the order of the files), file, id, offset and length (the record's place),
    before (ids before it in its file), n_tokens. `order` gives the order of the records, by default that of their keys.
    A null text is written as an empty one, null keys come
    first, and repeated rows are written as often as they occur. An empty table gives an empty index.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows = worker_encoder(tokenizer), []
        end = encoder.pack([end_id])

        def records() -> Iterator[bytes]:
            offset = before = 0
            held: list[bytes] = []
            size = 0
            for batch in batches:
                for doc_id, doc_text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    data = encoder.encode(doc_text.as_py() or "") + end
                    held.append(frame(data))
                    count = len(data) // encoder.dtype.itemsize
                    rows.append((doc_id, offset, len(held[-1]), before, count))
                    offset, before, size = offset + len(held[-1]), before + count, size + len(held[-1])
                    if size > BUFFER_BYTES:
                        yield b"".join(held)
                        held, size = [], 0
            yield b"".join(held)

        number = TaskContext.get().partitionId()
        name = write_new(folder, f"tokens-{number:06d}", records())
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * len(rows), pa.int32()), pa.array([name] * len(rows), pa.string()),
             *(pa.array(x, pa.int64()) for x in columns)],
            ["file_no", "file", "id", "offset", "length", "before", "n_tokens"])

    chosen = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                         F.struct(*(order or [F.col(key).cast("long")])).alias("place"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, math.ceil(size / TEXT_BYTES_PER_FILE))
    (chosen.repartitionByRange(files, "place").sortWithinPartitions("place").select("id", "text").mapInArrow(write, INDEX)
     .write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """Fetch the records that index rows name: id, file, offset, start, n_tokens, ids_crc32.

    start counts the ids of all records before this one, over all files; ids_crc32 is the checksum of
    the ids as 4-byte integers. `wide` says that the files hold 4-byte ids.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = batch.to_pydict()
            counts, sums = [], []
            for file, offset, length in zip(rows["file"], rows["offset"], rows["length"]):
                if file != name:
                    name, source = file, open_file(folder, file)
                ids = np.frombuffer(unframe(source.read_at(length, offset)), "<u4" if wide else "<u2").astype("<u4")
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("file"), batch.column("offset"), batch.column("start"),
                 pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["id", "file", "offset", "start", "n_tokens", "ids_crc32"])

    # one row per file
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("file_no", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return (index.join(totals, "file_no").withColumn("start", F.col("earlier") + F.col("before"))
            .select("id", "file", "offset", "length", "start").mapInArrow(read, DIGEST))


def encode_documents(docs: DataFrame, tokenizer: str, order: list[Column] | None = None) -> DataFrame:
    """Write documents to a new folder in the shared storage and describe each record as read back."""
    folder = fresh_path(docs.sparkSession, "token-records")
    index = write_records(docs, tokenizer, folder, order=order)
    wide = worker_encoder(tokenizer).dtype.itemsize == 4
    return (read_records(index, folder, wide).withColumnRenamed("id", "doc_id")
            .withColumn("file", F.concat(F.lit(f"{folder}/"), "file")))


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary records: doc_id, start, n_tokens, ids_crc32, and the file and offset."""
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")
