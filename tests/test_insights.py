from collections import defaultdict
from fractions import Fraction

import pytest

from reviewlake.operators.insights import rating_change_points, ratings_by_option
from reviewlake.plans import insights as i

from .conftest import assert_same_rows

CASES = [
    (i.run_weekly_new_reviews, i.WEEKLY_NEW_REVIEWS_SQL),
    (i.run_rating_band_share_by_location, i.RATING_BAND_SHARE_BY_LOCATION_SQL),
    (i.run_praise_and_complaint_terms, i.PRAISE_AND_COMPLAINT_TERMS_SQL),
    (i.run_review_version_history, i.REVIEW_VERSION_HISTORY_SQL),
    (i.run_refetch_failed_pages, i.REFETCH_FAILED_PAGES_SQL),
    (i.run_ratings_by_option, i.RATINGS_BY_OPTION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_matches_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run(spark, folder), folder, sql)


def test_change_points_equal_exact_fractions(spark):
    # Made-up ratings; product "even" has two equally good days, "flat" has no change.
    ratings = {"even": [(1, 1), (2, 5), (3, 1)], "flat": [(1, 4), (2, 4)], "one day": [(1, 1), (1, 5)],
               "mixed": [(d, (d * d * 7 + d // 9) % 5 + 1) for d in range(1, 29) for _ in range(d % 3 + 1)]}
    rows = [(p, f"202401{d:02}", r) for p, days in ratings.items() for d, r in days]
    rows += [("even", None, 5), ("even", "20240231", 5), ("even", "20240104", None)]
    want = {}
    for product, days in ratings.items():
        changes = defaultdict(Fraction)
        for day in sorted({d for d, _ in days})[1:]:
            a, b = [r for d, r in days if d < day], [r for d, r in days if d >= day]
            changes[day] = Fraction(len(a) * len(b), len(days)) * (
                Fraction(sum(b), len(b)) - Fraction(sum(a), len(a))) ** 2
        best = max(changes.values(), default=0)
        if best:
            want[product] = f"202401{min(d for d, c in changes.items() if c == best):02}"
    got = rating_change_points(spark.createDataFrame(rows, "product_id string, date string, rating int")).collect()
    assert {r.product_id: r.change_date for r in got} == want
    even = next(r for r in got if r.product_id == "even")
    assert (even.n_before, even.n_after, even.avg_before, even.avg_after) == (1, 2, 1.0, 3.0)


def test_options_of_odd_variant_names(spark):
    # Made-up variants: a repeated pair, an option named twice, an empty value, and text before the first option.
    rows = [("p", 5, "Color: Red Size: L"), ("p", 1, "Color: Blue"), ("p", 3, "x Color:  Red Color: Red"), ("p", 2, "Color: Size: L"),
            ("p", 4, "Color: Blue Color: Red"), ("p", None, "Color: Red"), ("p", 4, None), (None, 2, "Größe: 2:3")]
    found = ratings_by_option(spark.createDataFrame(rows, "product_id string, rating int, other string")).collect()
    assert {tuple(r) for r in found} == {
        ("p", "Color", "Red", 3, 4.0, 1.0), ("p", "Color", "Blue", 2, 2.5, 4.0), ("p", "Size", "L", 2, 3.5, None),
        (None, "Größe", "2:3", 1, 2.0, None)}
