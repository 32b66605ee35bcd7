"""Shards cut from a Hilbert curve over several columns of metadata.

Each column is quantised into levels that hold about equal numbers of rows. The
levels are coordinates of a cell, and a Hilbert curve visits neighbouring cells
one after another. Runs of that order make shards whose rows are alike in every
column at once, so a filter on any of them can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.numbering import number_within

#: Levels per column, as a power of two. Cells number 2 ** (BITS * columns).
BITS = 4


def _curve_steps(n: int) -> tuple[list[int], list[int]]:
    """How the curve runs through the 2 ** n parts of an n-dimensional cube.

    A state says at which corner the curve enters a cube and along which axis it
    leaves. For each state and part: the part's place on the curve, and the
    state in which the curve runs through that part.
    """
    size = 1 << n
    gray = [i ^ (i >> 1) for i in range(size)]

    def rotate(x: int, by: int) -> int:
        return (x << by % n | x >> n - by % n) & (size - 1)

    places, states = [], []
    for entry in range(size):
        for axis in range(n):
            for part in range(size):
                place = gray.index(rotate(part ^ entry, n - (axis + 1) % n))
                odd = place if place % 2 else max(place - 1, 0)
                turn = (~odd & (odd + 1)).bit_length() - 1
                enter = gray[2 * ((place - 1) // 2)] if place else 0
                places.append(place)
                states.append((entry ^ rotate(enter, axis + 1)) * n + (axis + turn + 1) % n)
    return places, states


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a point with ``bits``-bit integer coordinates."""
    n = len(coordinates)
    places, states = (F.array(*map(F.lit, x)) for x in _curve_steps(n))
    index, state = F.lit(0).cast("long"), F.lit(0)
    for level in reversed(range(bits)):
        part = sum((F.shiftright(c, level) % 2 * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        at = (state * (1 << n) + part).cast("int")
        index, state = index * (1 << n) + F.get(places, at), F.get(states, at)
    return index


def _number(column: Column) -> Column:
    """A number that orders strings by their first bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")


def shard_by_curve(rows: DataFrame, key: str, columns: list[str], shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` (gapless from 0): equal runs of the Hilbert order.

    ``columns`` hold numbers or strings; null counts as the least value. Shards
    differ by one row at most. ``key`` should tell rows apart.
    """
    kinds = dict(rows.dtypes)
    numbers = [F.coalesce(_number(F.col(c)) if kinds[c] == "string" else F.col(c).cast("double"),
                          F.lit(float("-inf"))) for c in columns]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.agg(*(F.percentile_approx(x, shares, 10_000) for x in numbers), F.count(F.lit(1))).first()
    levels = F.array(*(sum((F.when(x > F.lit(cut), 1).otherwise(0) for cut in own or []), F.lit(0))
                       for x, own in zip(numbers, cuts)))
    index = hilbert_index([F.get("curve", F.lit(i)) for i in range(len(columns))])
    placed = number_within(rows.withColumn("curve", levels).withColumn("curve", index), "curve", key, "slot")
    # A row for each cell of the curve: their number is fixed.
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("curve").count().select(
        "curve", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # The first ``longer`` shards have one row more.
    size, longer = divmod(cuts[-1], shards)
    place = F.col("_before") + F.col("slot")
    in_longer = place < longer * (size + 1)
    past = place - longer * (size + 1)
    return (placed.join(F.broadcast(cells), "curve")
            .withColumn("shard", F.when(in_longer, F.floor(place / (size + 1)))
                        .otherwise(longer + F.floor(past / max(size, 1))).cast("int"))
            .withColumn("slot", F.when(in_longer, place % (size + 1)).otherwise(past % max(size, 1)).cast("long"))
            .drop("_before"))


def shard_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards along source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_by_curve(docs, "doc_id", ["source", "lang", "size"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
