"""Remove lines that nearly repeat an earlier line of any document.

An exact set-similarity join: two lines match if the Jaccard similarity of their
words reaches a threshold. Words are ordered from rare to common. Two lines that
match then share a word among the first few of each (the prefix), so only lines
that meet in such a word are compared. Their lengths, the places of that word and
a 128-bit sketch of their words rule out nearly all other pairs before the words
themselves are compared. Each filter is a bound, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import free_name, with_row_keys, written
from reviewlake.llm.text_arrays import WORDS, count_words, hash_words, mix, reduce_vectors, small_batches, split_words

SIMILARITY = 0.8
#: Lines of fewer different words are left alone. With 1, only blank lines are.
LEAST_WORDS = 1
#: Counters for how common words are. Any order of the words is right; a better one is faster.
COUNTERS = 1 << 20
#: A line is compared with so many lines before it that share a word; a join does the rest.
NEIGHBOURS = 1024
#: It is compared word by word with so many of those that may match, before the join.
CANDIDATES = 3

#: Most rows to broadcast, of eight numbers each.
BROADCAST_ROWS = 250_000

#: Line breaks are words of their own.
LINES = WORDS.copy()
LINES[0x0A] = 2


class _Lines:
    """The different words of each line of a batch of texts, from rare to common.

    A word is a number of 40 bits. The highest 7 say how common it is, by the
    counter that it shares with a few others (``common``); the rest are a hash.
    """

    def __init__(self, texts: pa.Array, common: np.ndarray):
        words = split_words(texts, LINES)
        breaks = words.data[words.starts] == 0x0A
        # A run of n line breaks starts n lines, and so does a text.
        starts = np.where(breaks, words.ends - words.starts, 0)
        before = np.append(0, np.cumsum(starts))
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        line = before[1:] + text
        hashes = hash_words(words)
        codes = common[_counter(hashes)].astype(np.uint64) << np.uint64(33) | hashes >> np.uint64(31)
        # 24 bits hold the lines of a batch, or of a part of it.
        line, text, codes = line[~breaks], text[~breaks], codes[~breaks]
        parts = np.searchsorted(line, np.arange(0, line[-1] + 1 + (1 << 24), 1 << 24)) if len(line) else [0]
        keys = [np.sort((line[a:b] - line[a]).astype(np.uint64) << np.uint64(40) | codes[a:b])
                for a, b in zip(parts, parts[1:])]
        ordered = np.concatenate([np.empty(0, np.uint64), *keys])
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        line, text = line[new], text[new]
        self.words = ordered[new] & np.uint64((1 << 40) - 1)
        self.firsts = np.flatnonzero(np.diff(line, prepend=-1))
        self.sizes = np.diff(np.append(self.firsts, len(line)))
        self.text = text[self.firsts]
        self.number = line[self.firsts] - self.text - before[words.bounds[self.text]]

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each line's set of words."""
        return np.add.reduceat(mix(self.words), self.firsts).view(np.int64) if len(self.firsts) else np.empty(0, np.int64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _least_overlap(total):
    """Words that two lines with ``total`` words together must share to match."""
    return np.ceil(SIMILARITY / (1 + SIMILARITY) * total - 1e-9)


def _commonness(docs: DataFrame) -> np.ndarray:
    """How common the words of each counter are: four steps for each doubling of their number."""
    return (4 * np.log2(np.maximum(count_words(docs, split_words, COUNTERS), 1))).astype(np.uint8)


def _find_lines(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, line, key, size, low, high, prefix) of every line of enough words.

    ``low`` and ``high`` are the halves of its sketch. ``prefix`` holds 32 bits of each word: different words
    that agree in them only bring more lines together.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines = _Lines(batch["text"], common)
            words, owner = lines.words, np.repeat(np.arange(len(lines.sizes)), lines.sizes)
            prefix = lines.sizes - np.ceil(SIMILARITY * lines.sizes - 1e-9).astype(np.int64) + 1
            within = np.arange(len(words)) - lines.firsts[owner]
            bits, upper = np.uint64(1) << (words & np.uint64(63)), words & np.uint64(64) != 0
            # Words that two lines share cancel out, so only different ones tell their sketches apart.
            low, high = (np.bitwise_xor.reduceat(np.where(half, bits, np.uint64(0)), lines.firsts)
                         if len(words) else bits for half in (~upper, upper))
            enough = lines.sizes >= LEAST_WORDS
            chosen = (within < prefix[owner]) & enough[owner]
            offsets = np.concatenate([[0], np.cumsum(prefix[enough])])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(lines.text[enough])),
                "line": pa.array(lines.number[enough], pa.int32()), "key": pa.array(lines.keys()[enough]),
                "size": pa.array(lines.sizes[enough], pa.int32()),
                "low": pa.array(low[enough].view(np.int64)), "high": pa.array(high[enough].view(np.int64)),
                "prefix": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                   pa.array(words[chosen].astype(np.uint32).view(np.int32)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, line int, key long, size int, low long, high long, prefix array<int>")


def _may_match(rows: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Those of ``x`` whose lines can match that of ``y``, by length, place and sketch, if both meet in a word of their prefixes.

    ``rest`` is the number of a line's words from the shared one on.
    """
    total = rows["size"][x] + rows["size"][y]
    overlap = _least_overlap(total)
    long = np.flatnonzero(np.minimum(rows["rest"][x], rows["rest"][y]) >= overlap)
    x, y, most = x[long], y[long], (total - 2 * overlap)[long]
    apart = sum(np.bitwise_count((rows[half][x] ^ rows[half][y]).view(np.uint64)) for half in ("low", "high"))
    return x[apart <= most]


def _nearest_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row the nearest rows before it, of the same word, that may match.

    Rows come ordered by word and age. ``other`` is null if a row has more rows of
    its word before it than were compared; only then ``word`` names it.
    """
    carried: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("word", "key", "size", "rest", "low", "high")}
        if not len(new["word"]):
            continue
        rows = {c: np.concatenate([carried[c], v]) if carried else v for c, v in new.items()}
        found = np.zeros(len(rows["word"]), np.int8)
        at = np.arange(len(found) - len(new["word"]), len(found))
        pairs, stopped = [], []
        for back in range(1, NEIGHBOURS + 2):
            at = at[at >= back]
            at = at[rows["word"][at] == rows["word"][at - back]]
            enough = (found[at] == CANDIDATES) | (back > NEIGHBOURS)
            stopped.append(at[enough])
            at = at[~enough]
            if not len(at):
                break
            match = _may_match(rows, at, at - back)
            found[match] += 1
            pairs.append((match, match - back))
        keys, more = rows["key"], np.concatenate(stopped)
        x = np.concatenate([*(x for x, _ in pairs), more])
        y = np.concatenate([*(y for _, y in pairs), more])
        yield pa.record_batch({"key": pa.array(keys[x]),
                               "other": pa.array(keys[y], mask=np.arange(len(x)) >= len(x) - len(more)),
                               "word": pa.array(rows["word"][x], mask=np.arange(len(x)) < len(x) - len(more))})
        carried = {c: v[-NEIGHBOURS - 1:] for c, v in rows.items()}


def _all_candidates(some: DataFrame, places: DataFrame) -> DataFrame:
    """(key, other) for each line of ``some`` and every line of ``places`` before it that may match."""
    x, y = some.alias("x"), places.alias("y")
    total = F.col("x.size") + F.col("y.size")
    overlap = F.ceil(F.lit(SIMILARITY / (1 + SIMILARITY)) * total - 1e-9)
    older = F.struct("y.doc_id", "y.line") < F.struct("x.doc_id", "x.line")
    apart = sum(F.bit_count(F.col(f"x.{half}").bitwiseXOR(F.col(f"y.{half}"))) for half in ("low", "high"))
    return y.join(x, (F.col("x.word") == F.col("y.word")) & older & (F.least("x.size", "y.size") >= overlap)
                  & (F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place")) >= overlap)
                  & (apart <= total - 2 * overlap)
                  ).select(F.col("x.key").alias("key"), F.col("y.key").alias("other")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs (key, other) of lines whose words reach the similarity."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        for batch in batches:
            for column in batch.columns:
                wanted[column.to_numpy() & (1 << 24) - 1] = True
        yield pa.record_batch({"vector": pa.array([np.packbits(wanted).tobytes()], pa.binary())})

    wanted = np.unpackbits(reduce_vectors(pairs.select("key", "other").mapInArrow(mark, "vector binary"),
                                          (1 << 24) // 8, np.uint8, np.bitwise_or)).astype(bool)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines = _Lines(batch["text"], common)
            keys = lines.keys()
            if not len(keys):
                continue
            chosen = wanted[keys & (1 << 24) - 1] & (lines.sizes >= LEAST_WORDS)
            _, once = np.unique(np.where(chosen, keys, keys[0]), return_index=True)
            chosen &= np.isin(np.arange(len(keys)), once)
            words = lines.words[np.repeat(chosen, lines.sizes)].view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(lines.sizes[chosen])])
            yield pa.record_batch({"key": pa.array(keys[chosen]), "words": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(words))})

    words = (docs.select("text").mapInArrow(fetch, "key long, words array<long>")
             .groupBy("key").agg(F.first("words").alias("words")))
    both = pairs.join(words, "key").join(words.select(F.col("key").alias("other"), F.col("words").alias("others")), "other")
    shared = F.size(F.array_intersect("words", "others"))
    return both.where(shared >= F.lit(SIMILARITY) * (F.size("words") + F.size("others") - shared) - 1e-9).select("key", "other")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines) as in ``repeated_lines``, for documents that all have a doc_id of their own."""
    common = _commonness(docs)
    lines = written(_find_lines(docs, common), "lines")
    age = F.struct("doc_id", "line")
    sets = written(lines.groupBy("key").agg(
        F.min(age).alias("age"), F.first("size").alias("size"), F.first("low").alias("low"), F.first("high").alias("high"),
        F.first("prefix").alias("prefix")), "line-sets")
    # Shorter lines match only equal sets of words, which share a key.
    longer = sets.where(F.col("size") >= F.lit(SIMILARITY) * (F.col("size") + 1) - 1e-9)
    places = longer.select("key", "age.*", "size", "low", "high", F.posexplode("prefix").alias("place", "word"))
    ordered = (places.withColumn("rest", F.expr("size - place")).repartition("word")
               .sortWithinPartitions("word", "doc_id", "line").drop("doc_id", "line", "place"))
    near = written(ordered.mapInArrow(_nearest_candidates, "key long, other long, word int").distinct(), "candidates")
    matched = written(_verified(near.where("other is not null"), docs, common).select("key").distinct(), "matched")

    # Lines that share a word with more lines than were compared.
    rest = written(near.where("other is null").join(matched, "key", "left_anti").select("key", "word"), "rest")
    number = rest.count()
    if number:
        hint = F.broadcast if number <= BROADCAST_ROWS else lambda rows: rows
        some = written(places.join(hint(rest), ["key", "word"]), "rest-places")
        pairs = written(_all_candidates(hint(some), places), "pairs")
        keys = pairs.select("key").union(pairs.select("other")).distinct()
        holders = written(sets.join(keys, "key").select(F.col("age.doc_id").alias("_id")).distinct(), "holders")
        if holders.count() <= BROADCAST_ROWS:
            docs = docs.select("doc_id", "text").join(
                F.broadcast(holders), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        matched = matched.union(_verified(pairs, docs, common).select("key")).distinct()

    firsts = sets.select("key", F.col("age").alias("first")).join(
        matched.withColumn("matched", F.lit(True)), "key", "left")
    return (lines.select("doc_id", "line", "key").join(firsts, "key")
            .where(F.col("matched").isNotNull() | ~age.eqNullSafe(F.col("first")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of each document's lines that match an earlier line.

    Lines are ordered by doc_id, then by place. Lines of fewer than ``LEAST_WORDS``
    different words never count. Only documents with such lines have a row. Each row of ``docs`` is
    a document, also if it repeats a doc_id. Those without a doc_id come first.
    """
    rows = with_row_keys(docs.select("doc_id", "text"))
    found = _repeated_lines(rows.select(F.col("_row").alias("doc_id"), "text"))
    if found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType:
        return found
    return found.select("doc_id.doc_id", "lines")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that match an earlier one. All rows and columns stay."""
    row, numbers = free_name(docs, "_row"), free_name(docs, "_lines")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    rows = with_row_keys(docs, row)
    repeated = _repeated_lines(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), F.col("lines").alias(numbers))
    return (rows.join(repeated, row, "left")
            .withColumn("text", F.when(F.col(numbers).isNull(), F.col("text")).otherwise(text))
            .select(docs.columns))


def find_repeated_lines(spark, tables_dir: str) -> DataFrame:
    """The lines of all documents that nearly repeat an earlier one."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
