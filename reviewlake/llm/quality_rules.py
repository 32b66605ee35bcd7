"""A ledger of quality rules: measure each text once, then judge it under any policy.

``measure_rules`` evaluates every rule on whole texts and stores what it
measured and one bit per failed rule. Policies are versioned sets of rules.
Applying one, or finding what each of its rules costs, is bit arithmetic on the
ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[\x20\x09-\x0D]+"

#: Words whose company marks a text as abusive.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "worthless", "pathetic", "disgusting")

#: When a text fails each rule, in terms of its measurements. The order fixes the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "insults": "n_insults >= 2",
}

#: Rules that a kept text must pass, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2027-01": tuple(RULES),
}


def _mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more among ``words``."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        # Equal windows become neighbours; then each one covers the words up to the next.
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = F.transform(F.array(ordered), lambda o: F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(o) - 1),
                     lambda k: (F.get(o, k)["h"] == F.when(k > 0, F.get(o, k - 1)["h"]))
                     .eqNullSafe(True) | (F.get(o, k)["h"] == F.get(o, k + 1)["h"]).eqNullSafe(True)),
            lambda k: F.get(o, k)["i"])))
        return F.get(F.transform(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, b: a + b)), F.lit(0))

    return F.get(F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))), F.lit(0))


def measure_rules(docs: DataFrame) -> DataFrame:
    """The ledger: doc_id, the measurements of its text, and ``failures`` with a bit per failed rule.

    Words are runs of characters other than space and \\t to \\r. A null text has
    no words. One row per row of ``docs``, repeated rows included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ledger = (docs.select("doc_id", text.alias("text"))
              .select("doc_id", "text", lines.alias("lines"),
                      F.array_remove(F.split("text", SEPARATOR), "").alias("words"))
              .select("doc_id", F.size("words").cast("long").alias("n_words"),
                      F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                      (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", "")))
                      .cast("long").alias("n_symbols"),
                      (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                      _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                      F.size("lines").cast("long").alias("n_lines"),
                      F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
                      F.size(F.array_distinct(F.regexp_extract_all(
                          F.lower("text"), F.lit(rf"\b(?:{'|'.join(INSULTS)})\b"), 0)))
                      .cast("long").alias("n_insults")))
    failures = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())),
                   F.lit(0))
    return ledger.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether the text passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(_mask(policy))) == 0)


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that would be kept without it."""
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(_mask(policy))).alias("failed")).count()
    bits = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                               for i, rule in enumerate(RULES) if rule in POLICIES[policy])))
    return (sets.select("failed", "count", bits.alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0))
                .alias("n_failed"),
                F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))


def judge_documents(spark, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the newest policy."""
    ledger = measure_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = apply_policy(ledger, "base").withColumn("base_failed", ~F.col("kept")).drop("kept")
    return apply_policy(base, max(set(POLICIES) - {"base"})).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failures")
