"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the ids of a range of documents, in blocks of equal numbers of ids,
then an index: the byte offset of each block, and the id and first token of each
document. A reader finds any document from the index and unpacks only its blocks.

    header   8 bytes   "TOKBITS1"
    blocks             ids of ``bits`` bits each, lowest bit first, every block in whole bytes
    index              int64 arrays: block offsets, doc ids, first tokens (one more at the end)
    footer   32 bytes  int64: bits, ids in a block, blocks, documents
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import small_batches
from reviewlake.llm.tokenizing import encoder
from reviewlake.session import scratch_path

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16
#: Bytes of text whose ids go to one file.
FILE_BYTES = 128 << 20
#: Stands for a missing document id.
NO_ID = -1 << 63


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, one after another, lowest bit first."""
    # 32 ids fill ``bits`` words of 32 bits. Each row holds the same place of all such groups.
    groups = -(-len(ids) // 32)
    lanes = np.ascontiguousarray(np.pad(ids, (0, 32 * groups - len(ids))).reshape(groups, 32).T)
    words = np.zeros((bits + 1, groups), np.uint32)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * bits, 32)
        words[word] |= lane << np.uint32(shift)
        if shift + bits > 32:
            words[word + 1] |= lane >> np.uint32(32 - shift)
    return words[:bits].T.astype("<u4").tobytes()[:-(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_bits`` has packed."""
    groups = -(-count // 32)
    words = np.frombuffer(data.ljust(4 * groups * bits, b"\0"), "<u4").reshape(groups, bits)
    words = np.ascontiguousarray(words.T, np.uint32)
    lanes = np.empty((32, groups), np.uint32)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * bits, 32)
        lane[:] = words[word] >> np.uint32(shift)
        if shift + bits > 32:
            lane |= words[word + 1] << np.uint32(32 - shift)
    return (lanes & np.uint32((1 << bits) - 1)).T.reshape(-1)[:count]


class TokenWriter:
    """Writes one file, a block at a time."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.file.write(MAGIC)
        self.rest = np.empty(0, np.uint32)
        self.at, self.offsets, self.docs, self.starts = len(MAGIC), [], [], [0]

    def add(self, docs: list, ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents; ``ends`` says where each one's ids end in ``ids``."""
        self.docs += [NO_ID if d is None else d for d in docs]
        self.starts += (self.starts[-1] + ends).tolist()
        self.rest = np.concatenate([self.rest, ids])
        whole = len(self.rest) // BLOCK * BLOCK
        for first in range(0, whole, BLOCK):
            self._write(self.rest[first:first + BLOCK])
        self.rest = self.rest[whole:]

    def _write(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.file.write(pack_bits(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        for numbers in (self.offsets, self.docs, self.starts, [self.bits, BLOCK, len(self.offsets), len(self.docs)]):
            self.file.write(np.array(numbers, "<i8").tobytes())
        self.file.close()


class TokenReader:
    """Reads the ids of single documents or of a whole file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        self.bits, self.block, blocks, docs = np.frombuffer(file.read_at(32, size - 32), "<i8").tolist()
        index = np.frombuffer(file.read_at(8 * (blocks + 2 * docs + 1), size - 32 - 8 * (blocks + 2 * docs + 1)), "<i8")
        self.offsets, self.docs, self.starts = np.split(index, [blocks, blocks + docs])

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids from place ``first`` to before ``end``, of the blocks that hold them."""
        if first >= end:
            return np.empty(0, np.uint32)
        a, b = first // self.block, -(-end // self.block)
        count = min(b * self.block, int(self.starts[-1])) - a * self.block
        # Only the last block of a file is not full, and all start at whole bytes.
        data = self.file.read_at(-(-count * self.bits // 8), int(self.offsets[a]))
        return unpack_bits(data, self.bits, count)[first - a * self.block:end - a * self.block]

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at a place in the file."""
        return self.ids(int(self.starts[place]), int(self.starts[place + 1]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, and list the files: (path, start, n_tokens).

    Documents are in ascending order of doc_id, a whole number, within and across
    files; ``start`` counts the ids in the files before. A null text has no ids but the last. A task that runs
    again writes another file, and only the listed ones count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None
        for batch in small_batches(batches):
            if writer is None:
                filesystem, root = FileSystem.from_uri(folder)
                filesystem.create_dir(root)
                path = f"{folder}/{uuid.uuid4().hex}.tokens"
                bits = (encoder(tokenizer).tokenizer.get_vocab_size() - 1).bit_length()
                writer = TokenWriter(filesystem.open_output_stream(f"{root}/{path.rpartition('/')[2]}"), bits)
            ids, bounds = encoder(tokenizer).encode([t or "" for t in batch["text"].to_pylist()])
            ids = np.insert(ids, bounds[1:], end_id)
            writer.add(batch["doc_id"].to_pylist(), ids, bounds[1:] + np.arange(1, len(bounds)))
        if writer:
            writer.close()
            yield pa.record_batch({"path": [path], "first": pa.array([writer.docs[0]], pa.int64()),
                                   "n_tokens": pa.array([writer.starts[-1]], pa.int64())})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", "text").repartitionByRange(1 + size // FILE_BYTES, "doc_id")
               .sortWithinPartitions("doc_id"))
    files = ordered.mapInArrow(write, "path string, first long, n_tokens long").checkpoint()
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                filesystem, name = FileSystem.from_uri(path)
                with filesystem.open_input_file(name) as file:
                    reader = TokenReader(file)
                    # A few blocks at a time, whole documents.
                    parts = np.searchsorted(reader.starts[:-1] // (16 * BLOCK), np.arange(reader.starts[-1] // (16 * BLOCK) + 2))
                    for a, b in zip(parts, parts[1:]):
                        if a == b:
                            continue
                        bounds = reader.starts[a:b + 1]
                        view = memoryview(reader.ids(int(bounds[0]), int(bounds[-1]))).cast("B")
                        at = 4 * (bounds - bounds[0])
                        yield pa.record_batch({
                            "doc_id": pa.array(reader.docs[a:b], mask=reader.docs[a:b] == NO_ID),
                            "start": pa.array(start + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                            "ids_crc32": pa.array([crc32(view[x:y]) for x, y in zip(at, at[1:])], pa.int64())})

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)


def round_trip_documents(spark, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back.

    The tokenizer's folder is in TOKENIZER_DIR.
    """
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_path(spark, "tokens"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(files)
