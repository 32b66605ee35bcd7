"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most three of 64 bits agree in one of four
quarters, so those that share (part of) a quarter are compared with each other. A
block stores them as bit planes: one array for each bit, with a fingerprint in
each position. A few bitwise operations then update the distances of thousands of
pairs at once, and what exceeds the radius is dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reviewlake.llm.text_arrays import small_batches
from reviewlake.operators.components import connected_components
from reviewlake.session import shared_dir

#: Fingerprints in a block. Larger groups are cut into parts, and each pair of parts is a block.
BLOCK = 4096


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> bytes:
    """The SimHash of a text's shingles of ``words`` lower-cased words: 8 bytes, highest first.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A
    text of fewer words is one shingle; one without words has no bit set.
    """
    parts = text.lower().split()
    if not parts:
        return bytes(8)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(seed))), np.uint8).reshape(-1, 8)
    # Summing the bits of a thousand hashes at a time keeps long texts small.
    counts = sum(np.unpackbits(hashes[i:i + 1024], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 1024))
    return np.packbits(2 * counts > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; null texts have no words. The fingerprint is a signed 64-bit number."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()
            prints = np.frombuffer(b"".join(fingerprint(t, words) for t in texts), ">i8").astype(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, fingerprint long")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row i holds bit i of every fingerprint, 64 to a word, padded with zeros."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    padded = np.zeros((64, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, :len(prints)] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def close_pairs(queries: np.ndarray, others: np.ndarray, radius: int,
                skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, other) of fingerprints that differ in ``radius`` bits at most.

    Carry-save counters hold the distance of every pair, one bit of it per array;
    they start so high that they overflow beyond the radius. ``skip`` marks, as bit
    planes do, the others that each query leaves out.
    """
    planes, width = _planes(others), radius.bit_length()
    start = (1 << width) - 1 - radius
    far = skip.copy()
    counters = [np.full_like(far, ~np.uint64(0) if start >> i & 1 else 0) for i in range(width)]
    rows = np.arange(len(queries))
    for bit in range(64):
        flipped = np.where(queries[rows] >> np.uint64(63 - bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        carry = planes[bit] ^ flipped[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if bit % 8 == 7:
            near = np.flatnonzero((far != ~np.uint64(0)).any(axis=1))
            if len(near) < len(rows):
                rows, far, counters = rows[near], far[near], [c[near] for c in counters]
            if not len(rows):
                break
    query, other = np.nonzero(np.unpackbits((~far).view(np.uint8), axis=1))
    return rows[query], other


def _links(radius: int):
    """For the two parts of a block: (src, dst) links that connect all that lies within the radius."""
    def link(block: pa.Table) -> pa.Table:
        prints = block["fingerprint"].to_numpy().view(np.uint64)
        part = block["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        prints, part = prints[order], part[order]
        # Two parts are compared with each other, a single part with itself.
        split = int(np.searchsorted(part, part[-1]))
        labels = np.arange(len(prints))
        others = prints[split:]
        for first in range(0, split or len(prints), 256):
            rows = np.arange(first, min(first + 256, split or len(prints)))
            skip = np.zeros((len(rows), -(-len(others) // 64) * 64), np.uint8)
            skip[:, len(others):] = 1
            if not split:
                skip[:, :len(others)] = np.arange(len(others)) <= rows[:, None]
            a, b = close_pairs(prints[rows], others, radius, np.packbits(skip, axis=1).view(np.uint64))
            ends = np.searchsorted(a, np.arange(len(rows) + 1))
            for i in np.unique(a):
                members = np.append(b[ends[i]:ends[i + 1]] + split, rows[i])
                found = labels[members]
                if found.min() != found.max():
                    labels[np.isin(labels, found)] = found.min()
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"src": prints[moved].view(np.int64), "dst": prints[labels[moved]].view(np.int64)})
    return link


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(src, dst) links that connect all of the different ``fingerprint`` values within ``radius`` bits."""
    bands = radius + 1
    width = 64 // bands
    # Groups of about half a block; from some number of fingerprints on, all bits of a band count.
    used = min(width, max(0, (prints.count() // (BLOCK // 2)).bit_length()))
    keys = F.posexplode(F.array(*(F.shiftrightunsigned("fingerprint", 64 - width * i - used).bitwiseAND(F.lit((1 << used) - 1))
                                  for i in range(bands)))).alias("band", "group")
    grouped = prints.select("fingerprint", keys)
    sizes = grouped.groupBy("band", "group").count().select(
        "band", "group", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    blocks = (grouped.join(sizes, ["band", "group"]).withColumn("part", part)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("band", "group", "fingerprint", "part", F.least("part", "with").alias("a"),
                      F.greatest("part", "with").alias("b")))
    return blocks.groupBy("band", "group", "a", "b").applyInArrow(_links(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``radius`` bits at most.
    ``component_id`` is the least doc_id that links lead to, the document's own
    included. Texts without words all have fingerprint 0, and are linked like others.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(firsts.select("fingerprint"), radius))
    rooted = firsts.join(roots.select(F.col("node").alias("fingerprint"), "label"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def find_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, with fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
