"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps,
with the columns of ``docs``; the last one returns where each piece of them goes.
Each row is a document, also without a doc_id or with that of another row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.decontamination import find_contamination
from reviewlake.llm.importance_resampling import good_documents, resample
from reviewlake.llm.line_dedup import remove_repeated_lines
from reviewlake.llm.sequence_packing import pack_documents
from reviewlake.llm.simhash_dedup import near_duplicates
from reviewlake.llm.tables import free_name, with_row_keys
from reviewlake.session import scratch_path


def choose_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled as good. Rows that share a doc_id are judged one by one."""
    row = free_name(docs, "_row")
    rows = with_row_keys(docs, row)
    chosen = resample(rows, good_documents(spark.read.parquet(f"{tables_dir}/labels.parquet")), key=row)
    return rows.join(chosen.select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier one."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id.

    Rows that share a doc_id are documents of their own; of equal ones, one stays.
    """
    row = free_name(docs, "_row")
    rows = with_row_keys(docs, row)
    others = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where("doc_id != component_id")
    return rows.join(others.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    row = free_name(docs, "_row")
    rows = with_row_keys(docs, row)
    copies = find_contamination(rows.select(F.col(row).alias("doc_id"), "text"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return rows.join(copies.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a sequence of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", choose_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
