"""Properties: partition independence, consistency between marts, plan shape, term rules."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.text import review_terms
from reviewlake.plans import checks, dashboard, ledger

from .conftest import rows_of


@pytest.mark.parametrize("run", [dashboard.run_common_terms, dashboard.run_ratings_over_time_avg,
                                 dashboard.run_rolling_30_day_avg_rating,
                                 checks.run_repair_duplicate_keys, ledger.run_latest_progress])
def test_results_do_not_depend_on_partitioning(spark, odd, run):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(run(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of(run(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_band_counts_never_exceed_overall_counts(spark, odd):
    overall = dashboard.run_common_terms(spark, odd).select("product_id", "word", "w_count")
    banded = (dashboard.run_common_terms_high_low(spark, odd)
              .groupBy("product_id", "word").agg(F.sum("w_count").alias("banded")))
    over = banded.join(overall, ["product_id", "word"], "left").where(
        F.col("w_count").isNull() | (F.col("banded") > F.col("w_count")))
    assert over.count() == 0


PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas",
               "FlatMapGroupsInPandas")


@pytest.mark.parametrize("run", [
    dashboard.run_common_terms, dashboard.run_common_terms_high_low,
    dashboard.run_reviews_by_location, dashboard.run_products_count,
    dashboard.run_ratings_over_time_avg, dashboard.run_review_length,
    checks.run_sanitize_raw_reviews, checks.run_validate_reviews, checks.run_quality_tests])
def test_marts_and_checks_run_without_python(spark, odd, run):
    plan = run(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_EVAL)


def _python_terms(text):
    out, run = [], []
    for ch in text + " ":
        if ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd":
            run.append(ch)
        else:
            if len(run) >= 4:
                out.append("".join(run))
            run = []
    return out


def test_terms_follow_the_rule_on_random_text(spark):
    # Random made-up text over an alphabet of ASCII, accented and other-script
    # letters, digits, marks, punctuation and white space.
    alphabet = ("abcXYZ_09 \t\n,.'-!" "éüßøÅ" "αβγΩ" "жЯ" "中文" "٣٤" "६७" "́ " "😀")
    rng = random.Random(11)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.w for r in df.select("i", review_terms("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        want = [w.lower() for w in _python_terms(t)]
        assert [w for w in got[i]] == want, t


def test_global_positions_follow_the_sort(spark):
    from reviewlake.operators.ordering import with_position
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"w{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "n INT, word STRING").repartition(13)
    got = sorted((r.pos, r.n, r.word) for r in
                 with_position(df, [F.desc("n"), F.asc("word")]).collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(p, n, w) for p, n, w in got] == [(i + 1, n, w) for i, (n, w) in enumerate(want)]
