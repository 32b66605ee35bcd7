"""Column functions on hand-made values, including malformed ones."""

import pytest

from reviewlake.functions import text

CASES = [
    (text.split_dateline, "Reviewed in Spain on May 1, 2022", ["Reviewed in Spain", "May 1, 2022"]),
    (text.split_dateline, "Reviewed in Spain", None),
    (text.split_dateline, "a on b on c", None),
    (text.parse_brand, "byAcme", "Acme"),
    (text.parse_brand, "by Acme", " Acme"),
    (text.parse_brand, "byBaby Co", "Ba"),
    (text.parse_brand, "Acme", None),
    (text.parse_review_count, "12,345 total ratings, 1,234 with reviews", 1234),
    (text.parse_review_count, "1 total rating, 1 with review", None),
    (text.strip_commas, "good,cheap, 1,000", "goodcheap 1000"),
    (text.strip_apostrophes, "Cook's Kettle, 2 L", "Cooks Kettle, 2 L"),
    (text.parse_rating, "4.5 out of 5 stars", 4),
    (text.parse_rating, "10 out of 10", 1),
    (text.parse_rating, "", None),
    (text.parse_rating, "x out of 5", None),
    (text.clean_location, "Reviewed in the United States \U0001F1FA\U0001F1F8", "United States"),
    (text.clean_location, "Reviewed in the Netherlands", "Netherlands"),
    (text.clean_location, "Reviewed in México", "Mxico"),
    (text.parse_review_date, "March 5, 2023", "20230305"),
    (text.parse_review_date, "march  05, 2023", "20230305"),
    (text.parse_review_date, "Mar 5, 2023", None),
    (text.parse_review_date, "February 30, 2023", None),
    (text.parse_verified, "Verified Purchase", True),
    (text.parse_verified, "", False),
    (text.parse_verified, "Vine Customer Review", False),
    (text.review_terms, "Café don't well-made abc_1 2023 tea WELL",
     ["café", "well", "made", "abc_1", "2023", "well"]),
    (text.review_terms, None, []),
    (text.url_product_id, "https://shop.example/product-reviews/B01/?pageNumber=3", "B01"),
    (text.url_product_id, "https://shop.example/dp/B01", None),
    (text.url_page_no, "https://shop.example/product-reviews/B01/?pageNumber=3&x=1", 3),
    (text.url_page_no, "https://shop.example/product-reviews/B01/", None),
    (text.url_page_no, "https://x/?pageNumber=&pageNumber=4", None),
]


@pytest.mark.parametrize("fn,value,expected", CASES, ids=[f"{c[0].__name__}-{i}"
                                                          for i, c in enumerate(CASES)])
def test_column_function(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v STRING")
    assert df.select(fn("v").alias("r")).first().r == expected


def test_pages_needed(spark):
    df = spark.createDataFrame([(111, 100), (100, 100), (87, 100)], "now INT, past INT")
    got = [r.p for r in df.select(text.pages_needed("now", "past").alias("p")).collect()]
    assert got == [2, 0, -1]


def test_batch_path(spark):
    df = spark.createDataFrame([("raw", "B1", "20230305", "json")], "z STRING, i STRING, d STRING, e STRING")
    got = df.select(text.batch_path("z", "i", "d", "e").alias("p")).first().p
    assert got == "raw/products/B1/B1-20230305-reviews.json"


def test_day_timestamp_rejects_invalid_days(spark):
    df = spark.createDataFrame([("20240229",), ("20231399",), ("2024-3-5",), (None,),
                                ("20240101\n",)], "d STRING")
    got = [r.t for r in df.select(text.day_timestamp("d").alias("t")).collect()]
    assert str(got[0]) == "2024-02-29 00:00:00"
    assert got[1:] == [None, None, None, None]


def test_terms_keep_whole_runs_only(spark):
    df = spark.createDataFrame([("abc abcd ab_cd αβγδ ६७८९ x́yzw",)], "v STRING")
    got = df.select(text.review_terms("v").alias("r")).first().r
    # A combining accent ends a run, so "x" + accent + "yzw" gives no term.
    assert got == ["abcd", "ab_cd", "αβγδ", "६७८९"]


def test_filter_and_sanitize_keep_rows(spark):
    from reviewlake.operators.cleaning import filter_country, sanitize_reviews
    from reviewlake.schemas import RAW_REVIEW
    # Made-up scraped review rows, one foreign and one with a bad date.
    rows = [("B1", "R1", "Lee, J", "4.0 out of 5 stars", "Fast, quiet",
             "Reviewed in the United States \U0001F1FA\U0001F1F8", "March 5, 2023", "",
             "Verified Purchase", "Great tea & coffee,\ngreat price"),
            ("B1", "R2", "Ana", "5.0 out of 5 stars", "Bien", "Reviewed in Spain",
             "Mar 5, 2023", "Color: Red, Large", "", "")]
    raw = spark.createDataFrame(rows, RAW_REVIEW)
    assert [r.review_id for r in filter_country(raw).collect()] == ["R1"]
    assert filter_country(raw, "united states").count() == 0
    assert filter_country(raw, None).count() == 2
    clean = {r.review_id: r for r in sanitize_reviews(raw).collect()}
    r1, r2 = clean["R1"], clean["R2"]
    assert (r1.name, r1.rating, r1.title, r1.location, r1.date, r1.other, r1.verified, r1.body) == (
        "Lee J", 4, "Fast quiet", "United States", "20230305", None, True,
        "Great tea & coffee\ngreat price")
    assert (r2.date, r2.other, r2.verified, r2.body, r2.location) == (
        None, "Color: Red Large", False, None, "Spain")


def test_brand_from_leading_by_only(spark):
    df = spark.createDataFrame([("byBaby Co",), ("by Acme",), ("Acme",)], "v STRING")
    got = [r.b for r in df.select(text.parse_brand("v", only_leading_by=True).alias("b")).collect()]
    assert got == ["Baby Co", "Acme", None]
