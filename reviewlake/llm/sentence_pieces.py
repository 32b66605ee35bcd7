"""SentencePiece ids of whole texts, with the bytes of the text that each piece stands for.

A SentencePiece model normalises a text before it cuts it into pieces: its compiled
character map replaces the longest prefix that it knows, again and again, and spaces
become a letter of their own. Here each replacement records how many bytes it took from
the text and how many it made, so the end of a piece in the normalised text leads back
to a place in the text itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from reviewlake.llm.tables import LISTS
from reviewlake.llm.text_arrays import small_batches
from reviewlake.llm.tokenizing import WordMemory, spaced, words_after_space
from reviewlake.session import arrow_batches, written

#: Stands for a space in normalised texts.
SPACE = "▁"


def _char_sizes(texts: list[str]) -> np.ndarray:
    """Bytes of each character of all texts."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return np.diff(np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)))


class CharacterMap:
    """A compiled character map: a double array of the known prefixes, then the texts that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        """Where the children of a unit are, relative to it."""
        return unit >> 10 << (unit >> 6 & 8)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        found, place, unit = None, 0, self.units[0] if self.units else 0
        for i in range(at, len(text) if self.units else at):
            place ^= self._children(unit) ^ text[i]
            unit = self.units[place]
            if unit & 0x800000FF != text[i]:
                break
            if unit >> 8 & 1:
                first = self.units[place ^ self._children(unit)] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[first:self.texts.index(0, first)]
        return found


class PieceEncoder:
    """Encodes texts with a SentencePiece model, to the ids that the library gives.

    The model must have byte fallback and no user-defined pieces.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.library = SentencePieceProcessor(model_proto=data)
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{path} has no byte fallback, or has user-defined pieces")
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trim, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        #: Bytes of each piece in a normalised text.
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        # If no piece goes on after the start of a next word, words can be encoded one by one.
        self.by_word = self.prefix and self.escape and not self.trim and not self.map.units and not any(
            SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in model.pieces)
        # Normalised texts go to a model that leaves them as they are.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.inner = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.memory = WordMemory(self.learn)

    def normalise(self, text: str) -> tuple[str, list[int], list[int]]:
        """The normalised text, and the bytes that each replacement took from ``text`` and made of them.

        White space that the model leaves out belongs to the replacement before it, or else to the first.
        """
        source = text.encode()
        starts, parts, at, after_space = [], [], 0, self.trim
        while at < len(source):
            char = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
            size, new = self.map.longest(source, at) or (char, source[at:at + char])
            new = new.lstrip(b" ") if after_space else new
            if new:
                starts.append(at)
                parts.append(new)
                after_space = self.trim and new.endswith(b" ")
            at += size
        if self.trim and parts and parts[-1] == b" ":
            at = starts.pop()
            parts.pop()
        if parts and self.prefix:
            parts.insert(0, b" ")
            starts.insert(0, starts[0])
        if self.escape:
            parts = [p.replace(b" ", SPACE.encode()) for p in parts]
        taken = np.diff([0, *starts[1:], at] if starts else []).tolist()
        return b"".join(parts).decode(), taken, [*map(len, parts)]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts, one after another, and how many each has."""
        found = self.inner.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one after another, and how many each has, if ``by_word`` holds."""
        return self._ids([spaced(w).replace(" ", SPACE) for w in words])

    def _cut(self, texts: list[str], taken: np.ndarray, made: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Ids of normalised texts, and how many bytes of the source each piece covers."""
        ids, sizes = self._ids(texts)
        # A piece that ends within a replacement covers nothing of it; the piece that ends it covers it all.
        whole = np.searchsorted(np.cumsum(made), np.cumsum(self.sizes[ids]), "right")
        ends = np.append(0, np.cumsum(taken))[whole]
        return {"ids": (ids, sizes), "widths": (np.diff(ends, prepend=0), sizes)}

    def learn(self, words: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Ids and widths of words, if ``by_word`` holds."""
        source = [*map(spaced, words)]
        normal = [s.replace(" ", SPACE) for s in source]
        return self._cut(normal, _char_sizes(source), _char_sizes(normal))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and widths of the pieces of all ``texts``, and the offset of each text, one more at the end.

        A width is the number of bytes of the text that a piece covers. Pieces follow each other without
        gaps; if several share a character, the last of them covers it.
        """
        if self.by_word:
            words = [words_after_space(t) if t else [] for t in texts]
            numbers = self.memory.find(chain.from_iterable(words))
            (ids, sizes), (widths, _) = self.memory.take("ids", numbers), self.memory.take("widths", numbers)
            bounds = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])]
            widths[bounds[:-1][np.diff(bounds) > 0]] -= 1  # the space before a text isn't in it
        else:
            normal, taken, made = zip(*map(self.normalise, texts)) if texts else ((), (), ())
            found = self._cut([*normal], *(np.fromiter(chain.from_iterable(x), np.int64) for x in (taken, made)))
            (ids, sizes), (widths, _) = found["ids"], found["widths"]
            bounds = np.append(0, np.cumsum(sizes))
        return ids, widths, bounds


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, with the words it has seen so far."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, ends) of every row: the pieces of its text, then the model's end id.

    ``ends`` are the bytes of the text up to the end of each piece; a piece starts where the one before
    it ends. A null text is an empty one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pieces = piece_encoder(model)
            ids, widths, bounds = pieces.encode([t or "" for t in batch["text"].to_pylist()])
            ends = np.append(0, np.cumsum(widths))
            ends = np.insert(ends[1:], bounds[1:], ends[bounds[1:]]) - np.repeat(ends[bounds[:-1]], np.diff(bounds) + 1)
            ids = np.insert(ids, bounds[1:], pieces.library.eos_id())
            offsets = pa.array(bounds + np.arange(len(bounds)), pa.int32())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                                   "ends": pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, ends array<int>")


def decode_documents(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with a column ``text``, decoded from their ``ids`` by the library."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            library = piece_encoder(model).library
            texts = [library.decode(ids.values.to_numpy().tolist()) for ids in batch["ids"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("text", StringType())]))


def round_trip_pieces(spark, tables_dir: str) -> DataFrame:
    """Encode all documents, decode their ids again, and give digests of both; ``n_bytes`` counts what the pieces cover.

    The model's folder is in TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)
    digests = rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), F.element_at("ends", -1).cast("long").alias("n_bytes"))
    # A text has many ids, so few texts at once go from one worker to the other.
    with arrow_batches(spark, LISTS):
        return written(digests, "pieces")
