"""Token ids as length-delimited binary records with an offset index.

Record files hold one record per document, in ascending order of document id::

    length    unsigned 64-bit    bytes of the payload
    check     unsigned 32-bit    masked CRC-32 of the eight length bytes
    payload   document id (signed 64-bit), bytes per token id (8-bit), token ids
    check     unsigned 32-bit    masked CRC-32 of the payload
    end mark  one newline byte

All numbers are little-endian. A checksum is masked (rotated right by 15 bits,
plus a constant) so that payloads which themselves hold checksums stay safe.
Spark's own writer writes the files, so they reach any file system that Spark
reaches, and only finished tasks leave files behind. The end mark is the
writer's row separator.

The index is a Parquet table beside the files with a row per record: where it
lies, how many token ids come before it in the corpus, and a checksum of its
ids. A data loader shuffles the index and fetches records by offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetally.llm.tables import table
from tradetally.llm.tokens import piece_encoder, tokenizer_path
from tradetally.sources.store import new_run_dir

_LENGTH = struct.Struct("<QI")
_HEAD = struct.Struct("<qB")
_CHECK = struct.Struct("<I")
# Stands for a null document id in a record.
_NO_ID = -(1 << 63)
_MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record without its end mark; ``width`` is 2 or 4 bytes per id."""
    payload = (_HEAD.pack(_NO_ID if doc_id is None else doc_id, width)
               + ids.astype(f"<u{width}").tobytes())
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECK.pack(masked_crc(length)), payload,
                     _CHECK.pack(masked_crc(payload))))


def record_at(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Read the record at ``offset``: document id, token ids, offset of the next record.

    Raises ValueError when a checksum does not fit.
    """
    file.seek(offset)
    head = file.read(_LENGTH.size)
    length, check = _LENGTH.unpack(head)
    if check != masked_crc(head[:8]):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = file.read(length)
    if len(payload) < length or _CHECK.unpack(file.read(_CHECK.size))[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEAD.size)
    return (None if doc_id == _NO_ID else doc_id), ids, file.tell() + 1


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                  records_per_file: int = 10_000) -> DataFrame:
    """Encode the ``text`` of ``docs`` and write record files and index to ``folder``.

    Every document ends with ``end_id``. Null and empty texts become records of
    that one id; null document ids come first; repeated rows give repeated
    records; other columns are ignored; no rows give no records. A file holds at
    most ``records_per_file`` records, as a task reads one whole. Returns the index
    read back from ``folder``.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for ids, ends in encoder.encode(batch.column(1)):
                records = [frame(doc_ids[at + k], np.concatenate([part, end]), width)
                           for k, part in enumerate(np.split(ids, ends[:-1]))]
                at += len(records)
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(frames, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", records_per_file).text(f"{folder}/records"))
    _write_index(docs.sparkSession, folder)
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _scan(spark: SparkSession, folder: str, with_ids: bool) -> DataFrame:
    """Every record of the files, all checksums verified."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = pa.BufferReader(content.as_buffer())
                offset, start, rows = 0, 0, []
                while offset < data.size():
                    doc_id, ids, after = record_at(data, offset)
                    wide = ids.astype("<u4").tobytes()
                    rows.append((path, offset, after - offset, doc_id, len(ids), start,
                                 zlib.crc32(wide), wide if with_ids else None))
                    offset, start = after, start + len(ids)
                    if len(rows) == 5_000 or offset >= data.size():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(values, kind) for values, kind in zip(zip(*rows), _KINDS)],
                            _NAMES)
                        rows = []

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(f"{folder}/records").where("length > 0").select("path", "content"))
    return files.mapInArrow(records, "file string, offset long, length long, doc_id long, "
                                     "n_tokens long, start long, ids_crc32 long, ids binary")


_NAMES = ["file", "offset", "length", "doc_id", "n_tokens", "start", "ids_crc32", "ids"]
_KINDS = [pa.string(), *[pa.int64()] * 6, pa.binary()]


def _write_index(spark: SparkSession, folder: str) -> None:
    """Scan the files and write where each record lies and what comes before it."""
    in_file = f"{folder}/offsets"
    _scan(spark, folder, with_ids=False).drop("ids").write.parquet(in_file)
    rows = spark.read.parquet(in_file)
    # One row per file; files follow each other in order of their ids.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"),
                                     F.min_by("doc_id", "offset").alias("first_id"))
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    (rows.join(files, "file").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32",
        "file", "offset", "length").write.parquet(f"{folder}/index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records: document id, token ids as an array, file and offset."""
    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(value, "<u4") for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int64())), *batch.columns[2:]],
                ["doc_id", "ids", "file", "offset"])

    return (_scan(spark, folder, with_ids=True).select("doc_id", "ids", "file", "offset")
            .mapInArrow(arrays, "doc_id long, ids array<long>, file string, offset long"))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records and return what the files hold of each.

    One row per document: ``start`` token ids lie before its first, ``n_tokens``
    are its own, and ``ids_crc32`` is their checksum as 32-bit integers.
    """
    return write_records(table(spark, sf_dir, "documents"), new_run_dir(spark, "token-records"),
                         tokenizer_path("byte_bpe_50k.json"))
