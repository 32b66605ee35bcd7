"""Near-duplicate reviews: an exact set-similarity join over the terms of their bodies.

Two sets of a and b terms with a Jaccard index of at least t differ in at most
(a + b) * (1 - t) / (1 + t) terms, say d. If the terms are dealt over d + 2 parts by
their hash, such sets therefore agree in at least two whole parts. Each set gets
a key for every two of its parts, and only sets that share a key are compared.
Half of a usual review's terms go into one key, so reviews that merely use the
same common words hardly ever meet, however many there are. Those that meet are
first compared by a 64-bit sketch, then by the terms themselves. Each step is
a bound, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import review_terms
from reviewlake.session import written

#: Sets that may differ in more terms get a key for each part instead of each two, as two parts would be too many keys.
PAIRED_PARTS = 3
#: Sets per step of the key computation, which bounds its arrays.
SETS_AT_ONCE = 1000


def term_sets(reviews: DataFrame, min_terms: int = 20) -> DataFrame:
    """(product_id, review_id, terms): each key's distinct terms, sorted and joined by spaces.

    Keys with a NULL review_id, without terms, or with fewer than ``min_terms`` distinct
    terms are left out.
    """
    per_row = (reviews.where(F.col("review_id").isNotNull())
               .select("product_id", "review_id", F.array_join(F.array_distinct(review_terms("body")), " ").alias("_t")))
    # Sets, not lists: copies of a review collapse in the map-side partial
    # aggregation, so a key repeated millions of times holds one entry per
    # distinct text, not one per row.
    words = F.array_remove(F.array_distinct(F.split(F.array_join(F.collect_set("_t"), " "), " ")), "")
    sets = per_row.groupBy("product_id", "review_id").agg(F.array_sort(words).alias("terms"))
    return (sets.where(F.size("terms") >= max(min_terms, 1))
            .withColumn("terms", F.array_join("terms", " ")))


def _most_differences(terms: np.ndarray, threshold: float) -> np.ndarray:
    """In how many terms two similar sets can differ if neither has more than ``terms``."""
    return np.floor(2 * terms * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)


def _part_keys(hashes: np.ndarray, owner: np.ndarray, differences: int) -> Iterator[np.ndarray]:
    """Keys of the sets 0, 1, ... whose terms' ``hashes`` are given with their set; one key per set and step.

    Sets that differ in at most so many terms share a key.
    """
    paired = differences <= PAIRED_PARTS
    parts = differences + (2 if paired else 1)
    sums = np.zeros((owner[-1] + 1, parts), np.uint64)
    np.add.at(sums, (owner, (hashes % np.uint64(parts)).astype(np.int64)), hashes)
    for chosen in combinations(range(parts), 2 if paired else 1):
        key = np.full(len(sums), parts, np.uint64)
        for part in chosen:
            key = (key * np.uint64(parts) + np.uint64(part)) * np.uint64(0x9E3779B97F4A7C15) ^ sums[:, part]
            key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        yield key


def _keys_of_sets(threshold: float):
    schema = pa.schema([("set_id", pa.binary()), ("n_terms", pa.int32()), ("sketch", pa.int64()), ("key", pa.int64())])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SETS_AT_ONCE) for b in batches for i in range(0, b.num_rows, SETS_AT_ONCE)):
            lists = batch.column("hashes")
            hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            # Each term flips a bit: two sketches differ in no more bits than their sets do in terms.
            sketch = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), starts).view(np.int64)
            # Both sets of a pair have to be dealt alike. The larger one decides: a set is dealt as its own size asks,
            # and as any larger set that may resemble it does. Few numbers of differences are used, so these are few.
            largest = np.floor(sizes / threshold + 1e-9)
            steps = [0]
            while steps[-1] < _most_differences(largest.max(), threshold):
                steps.append(max(steps[-1] + 1, steps[-1] * 5 // 4))
            first, last = (np.searchsorted(steps, _most_differences(n, threshold)) for n in (sizes, largest))
            for step, differences in enumerate(steps):
                dealt = (first <= step) & (step <= last)
                if dealt.any():
                    own = pa.array(np.flatnonzero(dealt))
                    set_ids = batch.column("set_id").take(own)
                    counts, bits = pa.array(sizes[dealt].astype(np.int32)), pa.array(sketch[dealt])
                    owner = np.repeat(np.arange(len(own)), sizes[dealt])
                    for key in _part_keys(hashes[np.repeat(dealt, sizes)], owner, differences):
                        yield pa.RecordBatch.from_arrays([set_ids, counts, bits, pa.array(key.view(np.int64))], schema=schema)

    return keys


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(_sa, _sb): every two of the distinct ``sets`` (_sid, terms) that may be similar, and few others."""
    hashes = F.transform(F.split("terms", " "), lambda word: F.xxhash64(word))
    keys = (sets.select(F.col("_sid").alias("set_id"), hashes.alias("hashes"))
            .mapInArrow(_keys_of_sets(threshold), "set_id BINARY, n_terms INT, sketch LONG, key LONG"))
    a, b = keys.alias("a"), keys.alias("b")
    differences = (F.col("a.n_terms") + F.col("b.n_terms")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    return (a.join(b, F.col("a.key") == F.col("b.key"))
            .where((F.col("a.set_id") < F.col("b.set_id"))
                   & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= differences))
            .select(F.col("a.set_id").alias("_sa"), F.col("b.set_id").alias("_sb")).distinct())


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)).cast("double")
            / F.size(F.array_union(a, b)).cast("double"))


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.9, min_terms: int = 20) -> DataFrame:
    """All pairs of review keys (a before b) whose term sets have Jaccard index >= ``threshold`` (above 0).

    Keys with identical term sets are collapsed first (by a 128-bit digest of
    the sorted set), so copied reviews cost one comparison, and only verified
    set pairs are expanded back into key pairs.
    """
    # Sets and candidates are written once, compressed: each feeds several branches below. The candidates are
    # few, and as a table of known size they are sent to the sets instead of shuffling those.
    sets = written(term_sets(reviews, min_terms)
                   .withColumn("_sid", F.substring(F.unhex(F.sha2("terms", 256)), 1, 16)), "term-sets")
    members = sets.select("_sid", "product_id", "review_id")
    distinct_sets = sets.groupBy("_sid").agg(F.first("terms").alias("terms"))
    candidates = written(candidate_pairs(distinct_sets, threshold), "similar-sets")
    met = candidates.select(F.col("_sa").alias("_sid")).union(candidates.select("_sb"))
    texts = sets.join(met, "_sid", "left_semi").groupBy("_sid").agg(F.split(F.first("terms"), " ").alias("_t"))
    ta = texts.select(F.col("_sid").alias("_sa"), F.col("_t").alias("_ta"))
    tb = texts.select(F.col("_sid").alias("_sb"), F.col("_t").alias("_tb"))
    similar = (candidates.join(ta, "_sa").join(tb, "_sb")
               .select("_sa", "_sb", jaccard(F.col("_ta"), F.col("_tb")).alias("similarity"))
               .where(F.col("similarity") >= threshold))
    # Identical sets are similar to themselves.
    same = (members.groupBy("_sid").agg(F.count(F.lit(1)).alias("_m"))
            .where(F.col("_m") > 1)
            .select(F.col("_sid").alias("_sa"), F.col("_sid").alias("_sb"),
                    F.lit(1.0).alias("similarity")))
    ma = members.select(F.col("_sid").alias("_sa"), F.col("product_id").alias("_pa"),
                        F.col("review_id").alias("_ra"))
    mb = members.select(F.col("_sid").alias("_sb"), F.col("product_id").alias("_pb"),
                        F.col("review_id").alias("_rb"))
    pairs = similar.unionByName(same).join(ma, "_sa").join(mb, "_sb")
    first_is_a = ((F.col("_pa") < F.col("_pb"))
                  | ((F.col("_pa") == F.col("_pb")) & (F.col("_ra") < F.col("_rb"))))
    ordered = pairs.where((F.col("_pa") != F.col("_pb")) | (F.col("_ra") != F.col("_rb")))
    ordered = ordered.where(first_is_a | (F.col("_sa") != F.col("_sb")))
    return ordered.select(
        F.when(first_is_a, F.col("_pa")).otherwise(F.col("_pb")).alias("product_id_a"),
        F.when(first_is_a, F.col("_ra")).otherwise(F.col("_rb")).alias("review_id_a"),
        F.when(first_is_a, F.col("_pb")).otherwise(F.col("_pa")).alias("product_id_b"),
        F.when(first_is_a, F.col("_rb")).otherwise(F.col("_ra")).alias("review_id_b"),
        "similarity")
