"""Changes over time and differences between groups: what to look at next in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import day_of, url_page_no, url_product_id
from reviewlake.operators.marts import HIGH_BAND, LOW_BAND, banded_term_counts, with_product

REVIEW_CONTENT = ["name", "rating", "title", "location", "date", "other", "verified", "body"]


def weekly_new_reviews(reviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """(product_id, week_start, new_reviews) for every ISO week in which a product was loaded.

    A review counts on its product's first load day on or after its own day.
    Reviews are counted per day first, so the window sees days and not reviews.
    """
    loads = (ledger.where("status = 3").select("product_id", day_of("date").alias("day"))
             .where("day is not null").distinct().withColumn("load_day", F.col("day")).withColumn("n", F.lit(0)))
    written = (reviews.where("review_id is not null").groupBy("product_id", "review_id")
               .agg(F.min(day_of("date")).alias("day")).where("day is not null")
               .groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n")))
    later = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (loads.unionByName(written, allowMissingColumns=True)
            .withColumn("load_day", F.first("load_day", ignorenulls=True).over(later))
            .where("load_day is not null")
            .groupBy("product_id", F.date_trunc("week", "load_day").cast("date").alias("week_start"))
            .agg(F.sum("n").alias("new_reviews")))


def rating_band_share_by_location(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Share of ratings above and below 3 per product and reviewer country; unrated reviews don't count."""
    shares = reviews.groupBy("product_id", "location").agg(
        F.count("rating").alias("n_rated"),
        F.avg((F.col("rating") > 3).cast("double")).alias("high_share"),
        F.avg((F.col("rating") < 3).cast("double")).alias("poor_share"))
    return with_product(shares, products)


def praise_and_complaint_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per product and rating band that are most particular to the band.

    Words are scored by the log-likelihood ratio of their counts in both bands.
    """
    def in_band(band: str):
        return F.sum(F.when(F.col("high_low") == band, F.col("w_count")).otherwise(0))

    words = (banded_term_counts(reviews.where("rating != 3")).groupBy("product_id", "word")
             .agg(in_band(HIGH_BAND).alias("high_count"), in_band(LOW_BAND).alias("poor_count")))
    totals = (words.groupBy("product_id")
              .agg(F.sum("high_count").alias("high_total"), F.sum("poor_count").alias("poor_total"))
              .where("high_total > 0 and poor_total > 0"))

    def part(count: str, total: str):
        expected = F.col(total) * (F.col("high_count") + F.col("poor_count")) / (F.col("high_total") + F.col("poor_total"))
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    lean = F.col("high_count") * F.col("poor_total") - F.col("poor_count") * F.col("high_total")
    best = Window.partitionBy("product_id", "high_low").orderBy(F.desc("score"), "word")
    return (words.join(totals, "product_id").where(lean != 0)
            .withColumn("high_low", F.when(lean > 0, HIGH_BAND).otherwise(LOW_BAND))
            .withColumn("score", 2 * (part("high_count", "high_total") + part("poor_count", "poor_total")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "high_low", "rank", "word", "high_count", "poor_count", "score"))


def rating_change_points(reviews: DataFrame) -> DataFrame:
    """The day per product that best splits its ratings into a lower and a higher part.

    For n1 and n2 ratings before and from a day on, the change is
    n1 * n2 / (n1 + n2) times the squared difference of their means. Up to a factor
    that is the same for all days, it is the fraction gap^2 / (n1 * n2) of whole
    numbers. Long division to 36 places compares such fractions exactly for
    products of up to a billion reviews. The earliest of equal days wins.
    """
    days = (reviews.where(day_of("date").isNotNull() & F.col("rating").isNotNull())
            .groupBy("product_id", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")))
    product = Window.partitionBy("product_id")
    before = product.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    splits = (days.select("product_id", "date", F.sum("n").over(before).alias("n_before"),
                          F.sum("stars").over(before).alias("stars_before"),
                          F.sum("n").over(product).alias("n_all"), F.sum("stars").over(product).alias("stars_all"))
              .where("n_before is not null")
              .withColumn("n_after", F.expr("n_all - n_before"))
              .withColumn("gap", F.expr("cast(stars_all * n_before - stars_before * n_all as decimal(19, 0))"))
              .where("gap != 0")
              .withColumn("below", F.expr("cast(n_before * n_after as decimal(19, 0))"))
              .withColumn("rest_1", F.expr("gap * gap % below * 1000000000000000000BD"))
              .withColumn("rest_2", F.expr("rest_1 % below * 1000000000000000000BD")))
    change = F.struct(F.expr("gap * gap div below"), F.expr("rest_1 div below"), F.expr("rest_2 div below"),
                      -F.col("date").cast("int"))
    split = F.struct(F.col("date").alias("change_date"), "n_before", "n_after",
                     F.expr("stars_before / n_before").alias("avg_before"),
                     F.expr("(stars_all - stars_before) / n_after").alias("avg_after"))
    return splits.groupBy("product_id").agg(F.max_by(split, change).alias("split")).select("product_id", "split.*")


def review_version_history(prep_reviews: DataFrame) -> DataFrame:
    """Every edition of each review, with the run days on which it was current.

    If a run day holds different rows of a review, the least one counts.
    """
    review = ["product_id", "review_id"]
    readings = prep_reviews.groupBy(*review, "run_date").agg(F.min(F.struct(*REVIEW_CONTENT)).alias("content"))
    by_day = Window.partitionBy(*review).orderBy("run_date")
    changed = F.lag("run_date").over(by_day).isNull() | ~F.col("content").eqNullSafe(F.lag("content").over(by_day))
    editions = (readings.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(by_day).cast("int"))
                .groupBy(*review, "version")
                .agg(F.min("run_date").alias("valid_from"), F.count(F.lit(1)).alias("n_readings"),
                     F.min("content").alias("content")))
    following = F.lead("valid_from").over(Window.partitionBy(*review).orderBy("version"))
    return editions.select(*review, "version", "valid_from", following.alias("valid_to"), "n_readings", "content.*")


def refetch_failed_pages(page_fetches: DataFrame, watched: DataFrame) -> DataFrame:
    """Listing pages of watched products that were tried and never came whole.

    ``pages_behind`` counts the later pages of the same listing that did come.
    """
    whole = (F.col("http_status") == 200) & F.coalesce(F.expr("received_bytes >= declared_bytes"), F.lit(True))
    pages = (page_fetches.withColumn("product_id", url_product_id("url")).withColumn("page_no", url_page_no("url"))
             .where("page_no is not null").join(watched, "product_id", "left_semi")
             .groupBy("run_date", "product_id", "page_no")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
                  F.max(F.coalesce(whole, F.lit(False)).cast("int")).alias("came")))
    behind = (Window.partitionBy("run_date", "product_id").orderBy(F.desc("page_no"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.withColumn("pages_behind", F.coalesce(F.sum("came").over(behind), F.lit(0)))
            .where("came = 0").drop("came"))


def ratings_by_option(reviews: DataFrame) -> DataFrame:
    """(product_id, option, value, n_rated, avg_rating, avg_others): ratings of each variant of a product.

    ``other`` names the options of the reviewed variant, as in ``Capacity: 2 L Color: Red``. An option is a run of
    letters before a colon, and its value is the text up to the next one. ``avg_others`` is the mean rating
    of the reviews that name the option, but not this value. Reviews without a rating don't count.
    """
    option = r"\p{L}+:"
    named = F.transform(F.regexp_extract_all("other", F.lit(f"({option})"), 1), lambda o: F.regexp_replace(o, ":$", ""))
    values = F.transform(F.slice(F.split("other", option), 2, 1_000_000), lambda v: F.regexp_replace(v, r"^\s+|\s+$", ""))
    pairs = F.filter(F.zip_with(named, values, lambda o, v: F.struct(o.alias("option"), v.alias("value"))),
                     lambda p: p["value"] != "")
    # A pair without a value stands for all reviews that name the option.
    options = F.transform(pairs, lambda p: F.struct(p["option"].alias("option"), F.lit(None).cast("string").alias("value")))
    totals = (reviews.where("rating is not null and other is not null")
              .select("product_id", "rating", F.explode(F.array_distinct(F.concat(pairs, options))).alias("pair"))
              .groupBy("product_id", "pair.option", "pair.value").agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    every = totals.where("value is null").select(
        F.col("product_id").alias("_product"), F.col("option").alias("_option"), F.col("n").alias("_n"), F.col("total").alias("_total"))
    same = F.col("product_id").eqNullSafe(F.col("_product")) & (F.col("option") == F.col("_option"))
    return totals.where("value is not null").join(every, same).select(
        "product_id", "option", "value", F.col("n").alias("n_rated"), (F.col("total") / F.col("n")).alias("avg_rating"),
        F.expr("try_divide(_total - total, _n - n)").alias("avg_others"))
