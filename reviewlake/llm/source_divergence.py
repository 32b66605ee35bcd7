"""How far the wording of each source is from that of the other sources of its language.

Each task folds whole documents into stripes: a term's number of documents and its count in
every source. A full table of stripes is spilled, and the stripes of a term are merged by key.
A merged stripe holds all that its term adds to any divergence, so the pairs of sources are
summed from the stripes without ever being joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import written
from reviewlake.llm.text_arrays import small_batches

#: Letters, and all characters beyond ASCII, form terms.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Stripes that a task holds before it spills them.
STRIPES = 500_000
#: What each term's count is raised by, and what shares are counted in.
SMOOTHING, UNIT = 5, 1_000_000_000


def fold_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, n_docs, counts) by task: documents with the term, and its count by source."""
    def spill(stripes: dict[str, dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
        for lang, terms in stripes.items():
            rows = [*terms.items()]
            for first in range(0, len(rows), 20_000):
                part = rows[first:first + 20_000]
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(part), pa.string()),
                    "term": pa.array([term for term, _ in part], pa.binary()).cast(pa.string()),
                    "n_docs": pa.array([stripe[0] for _, stripe in part], pa.int64()),
                    "counts": pa.array([[*stripe[1].items()] for _, stripe in part], pa.map_(pa.string(), pa.int64()))})

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[str, dict[bytes, list]] = {}
        for batch in small_batches(batches):
            columns = (pc.fill_null(batch[c], "").to_pylist() for c in ("lang", "source", "text"))
            for lang, source, text in zip(*columns):
                terms = stripes.setdefault(lang, {})
                for term, n in Counter(TERM.findall(text.encode().lower())).items():
                    stripe = terms.get(term)
                    if stripe is None:
                        terms[term] = [1, {source: n}]
                    else:
                        stripe[0] += 1
                        stripe[1][source] = stripe[1].get(source, 0) + n
            if sum(map(len, stripes.values())) > STRIPES:
                yield from spill(stripes)
                stripes = {}
        yield from spill(stripes)

    return docs.select("lang", "source", "text").mapInArrow(
        fold, "lang string, term string, n_docs long, counts map<string,long>")


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """One stripe (lang, term, n_docs, counts) for each term of a language."""
    # All steps use the partitioning of the first one.
    cells = stripes.repartition("lang", "term").select(
        "lang", "term", "n_docs", F.posexplode("counts").alias("place", "source", "count"))
    sums = cells.groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum(F.when(F.col("place") == 0, F.col("n_docs"))).alias("n_docs"))
    return sums.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in whole units from 1. Exact for any counts."""
    above = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(UNIT)
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(28,0)")) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and pair of its sources: the differences of their shares, summed over a batch of terms."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            shares = batch.filter(pc.equal(batch["lang"], lang))["shares"]
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            for x in range(table.shape[1] - 1):
                sums = np.abs(table[:, x + 1:] - table[:, x:x + 1]).sum(axis=0)
                yield pa.record_batch({
                    "lang": pa.array([lang.as_py()] * len(sums), pa.string()), "x": pa.array(np.full(len(sums), x), pa.int32()),
                    "y": pa.array(np.arange(x + 1, x + 1 + len(sums)), pa.int32()), "value": pa.array(sums)})


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    - ``pair``: every other source (``item``) of the language, by the difference of all term shares.
    - ``term``: the ``top_terms`` terms that the source uses more than its language does, by how much.

    Only terms in at least ``least_docs`` documents of the language count. Shares are in billionths. A null
    text, language or source is an empty one. The higher value ranks first, then the lesser item.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = written(merge_stripes(fold_stripes(docs)).where(F.col("n_docs") >= least_docs), "stripes")
    totals = kept.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"),
                                    F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    langs = written(sources.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
                    .withColumn("terms", F.coalesce("terms", F.lit(0))), "languages")

    shares = F.transform("sources", lambda s: _share(F.coalesce(F.col("counts")[s["source"]], F.lit(0)), s["n"], F.col("terms")))
    count = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, b: a + b)
    rated = kept.join(langs, "lang").select(
        "lang", "term", "counts", "sources", shares.alias("shares"), _share(count, F.col("n"), F.col("terms")).alias("usual"))

    sums = rated.select("lang", "shares").mapInArrow(_pair_sums, "lang string, x int, y int, value long")
    sums = sums.groupBy("lang", "x", "y").agg(F.sum("value").alias("value"))
    # Sources of a language without common terms are pairs too.
    places = langs.select("lang", F.posexplode("sources").alias("x", "own"), "sources").select(
        "lang", "x", F.col("own.source").alias("source"), F.posexplode("sources").alias("y", "other")).where("x != y")
    pairs = (places.withColumn("low", F.least("x", "y")).withColumn("high", F.greatest("x", "y"))
             .join(sums.select("lang", F.col("x").alias("low"), F.col("y").alias("high"), "value"), ["lang", "low", "high"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))

    terms = rated.select("lang", "term", "usual", "counts", F.explode(F.arrays_zip("sources.source", "shares")).alias("own")).select(
        "lang", F.col("own.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("own.shares") - F.col("usual")).alias("value"), F.col("counts")[F.col("own.source")].alias("count"))
    terms = terms.where("count > 0 and value > 0").drop("count")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def audit_documents(spark, tables_dir: str) -> DataFrame:
    """What sets the sources of the documents table apart."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))


#: The same for a table ``documents``, as one statement.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     translate(coalesce("text", ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS words
              FROM documents),
used AS (SELECT lang, source, term, count(*)::HUGEINT AS n, count(DISTINCT id) AS n_docs
         FROM (SELECT id, lang, source, unnest(regexp_extract_all(words, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs)
         GROUP BY ALL),
kept AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM used GROUP BY ALL HAVING sum(n_docs) >= 30),
vocabulary AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS n FROM kept GROUP BY ALL),
groups AS (SELECT d.lang, d.source, coalesce(sum(u.n), 0)::HUGEINT AS n
           FROM (SELECT DISTINCT lang, source FROM docs) d
           LEFT JOIN (SELECT u.* FROM used u SEMI JOIN kept k ON u.lang = k.lang AND u.term = k.term) u
             ON u.lang = d.lang AND u.source = d.source GROUP BY ALL),
shares AS (SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS count,
                  1 + 1000000000 * (coalesce(u.n, 0) + 5) // (g.n + 5 * v.v) AS p,
                  1 + 1000000000 * (k.n + 5) // (v.n + 5 * v.v) AS q
           FROM groups g JOIN kept k USING (lang) JOIN vocabulary v USING (lang)
           LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
                 coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                           WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
          UNION ALL
          SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE count > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
