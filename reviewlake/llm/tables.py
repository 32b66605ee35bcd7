"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import written


#: Most texts whose lists of ids a task holds at once.
LISTS = 500


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, after as many underscores as no column of ``docs`` has it (in any case)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_keys(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a new column ``name`` that is never null and differs in all rows.

    It is the doc_id if that does. Otherwise it holds the doc_id and a number, which tells rows
    without a doc_id, or with that of another row, apart. Those rows are written, so their numbers last.
    """
    shared = written(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    named, number = docs.where("doc_id is not null"), free_name(docs, "_number")
    alike = docs.where("doc_id is null").unionByName(named.join(shared, "doc_id", "left_semi"))
    alike = written(alike.withColumn(number, F.monotonically_increasing_id()), "shared-rows")
    others = named.join(shared, "doc_id", "left_anti").withColumn(number, F.lit(-1).cast("long"))
    return others.unionByName(alike).withColumn(name, F.struct("doc_id", number)).drop(number)
