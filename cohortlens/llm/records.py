"""Token ids in binary record files with an offset index for shuffled reads.

A shard ``part-00000.rec`` holds one record per document: the payload length (unsigned 64-bit), the
masked CRC-32 of those eight bytes, the payload, and the masked CRC-32 of the payload, all
little-endian. The payload is the document's token ids, the end id included, as unsigned integers of
2 bytes, or of 4 bytes if the vocabulary has ids over 65,535. ``part-00000.idx`` beside it holds three
signed 64-bit integers per record: document id, byte offset of the record, and number of ids before it
in the shard. A closing entry with the size of the file and the number of all its ids follows, so the
width of an id is a payload's length divided by its number of ids. Shards follow each other in
ascending document id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.bpe import BytePairs, read_vocabulary
from cohortlens.llm.fragments import loaded, text_runs
from cohortlens.llm.storage import shared_folder

_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")


class DamagedRecord(ValueError):
    """A record whose length or checksum doesn't match its content."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _TAIL.pack(masked_crc(length)), payload, _TAIL.pack(masked_crc(payload))))


def unframe(data: bytes, at: int = 0) -> tuple[bytes, int]:
    """The payload of the record at a byte offset, and the offset of the next record."""
    try:
        length, crc = _HEAD.unpack_from(data, at)
        start, end = at + _HEAD.size, at + _HEAD.size + length
        if masked_crc(data[at : at + 8]) != crc or masked_crc(data[start:end]) != _TAIL.unpack_from(data, end)[0]:
            raise DamagedRecord(f"checksum mismatch in the record at byte {at}")
    except struct.error as error:
        raise DamagedRecord(f"record cut short at byte {at}") from error
    return data[start:end], end + _TAIL.size


@dataclass(frozen=True)
class Shard:
    """One record file: its number, its records and its ids."""

    number: int
    documents: int
    tokens: int


def write_records(docs: DataFrame, folder: str, end_id: int = 0, vocabulary: str | None = None) -> list[Shard]:
    """Encode ``text`` of every document, append ``end_id`` and write the record files.

    Documents are dealt to shards by ranges of ``doc_id``, so every shard is written by one task and
    their order is the global order. Null texts count as empty; rows that repeat an id stay, ordered
    by text. A repeated task writes the same file again. Returns one entry per shard.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, attempt = f"{root}/part-{task.partitionId():05d}", f".{task.taskAttemptId()}.tmp"
        pairs = loaded(BytePairs, spec.value)
        width = 2 if max(pairs.width - 1, end_id) < 1 << 16 else 4
        kind, end = f"<u{width}", end_id.to_bytes(width, "little")
        offset = tokens = 0
        index = []
        with store.open_output_stream(f"{name}.rec{attempt}") as file:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for start, data, offsets in text_runs(batch.column("text")):
                    values, ends = pairs.encode_run(data, offsets)
                    raw, ends = values.astype(kind).tobytes(), ends.tolist()
                    for doc_id, a, b in zip(ids[start:], ends, ends[1:], strict=False):
                        record = frame(raw[a * width : b * width] + end)
                        file.write(record)
                        index.append((doc_id, offset, tokens))
                        offset, tokens = offset + len(record), tokens + b - a + 1
        with store.open_output_stream(f"{name}.idx{attempt}") as file:
            file.write(np.array([*index, (0, offset, tokens)], dtype="<i8").tobytes())
        for ending in ("rec", "idx"):
            store.move(f"{name}.{ending}{attempt}", f"{name}.{ending}")
        yield pa.RecordBatch.from_pydict({"number": [task.partitionId()], "documents": [len(index)], "tokens": [tokens]})

    rows = ordered.mapInArrow(run, "number long, documents long, tokens long").collect()
    return [Shard(*row) for row in sorted(rows)]


def read_index(store: fs.FileSystem, name: str) -> np.ndarray:
    """Rows of document id, byte offset and number of ids before, and the closing entry, of a shard."""
    with store.open_input_stream(f"{name}.idx") as file:
        return np.frombuffer(file.read(), dtype="<i8").reshape(-1, 3)


def _ids(payload: bytes, count: int) -> np.ndarray:
    return np.frombuffer(payload, dtype=f"<u{len(payload) // count}")


def read_document(folder: str, shard: int, row: int) -> np.ndarray:
    """The ids of one document, found by the shard's index without reading the rest of the file."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/part-{shard:05d}"
    (_, start, before), (_, stop, after) = read_index(store, name)[row : row + 2].tolist()
    with store.open_input_file(f"{name}.rec") as file:
        file.seek(start)
        return _ids(unframe(file.read(stop - start))[0], after - before)


def read_records(spark: SparkSession, folder: str, shards: list[Shard]) -> DataFrame:
    """Every record of the files: doc_id, start (ids before it in all files), n_tokens, token_bytes.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers. Checksums are verified.
    """
    starts = np.cumsum([0, *(s.tokens for s in shards)]).tolist()
    rows = [(s.number, start) for s, start in zip(shards, starts, strict=False) if s.documents]
    files = spark.createDataFrame(rows, "number long, start long").repartition(max(1, len(rows)), "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for number, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = f"{root}/part-{number:05d}"
                index = read_index(store, name)
                with store.open_input_file(f"{name}.rec") as file:
                    for at in range(0, len(index) - 1, 500):
                        reach = index[at : at + 501]
                        part, counts = reach[:-1], np.diff(reach[:, 2]).tolist()
                        file.seek(int(part[0, 1]))
                        data, place, found = file.read(int(reach[-1, 1] - part[0, 1])), 0, []
                        for count in counts:
                            payload, place = unframe(data, place)
                            found.append(_ids(payload, count).astype("<u4").tobytes())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part[:, 0]), pa.array(part[:, 2] + start), pa.array([len(x) // 4 for x in found], type=pa.int64()), pa.array(found, type=pa.binary())],
                            names=["doc_id", "start", "n_tokens", "token_bytes"],
                        )

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, token_bytes binary")


def written_and_read(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write documents to a new folder of record files below the shared folder, and read them back."""
    folder = shared_folder(docs.sparkSession, "token-records")
    return read_records(docs.sparkSession, folder, write_records(docs, folder, vocabulary=vocabulary))
