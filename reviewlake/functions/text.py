"""Column expressions that parse and clean scraped review text.

Each function takes and returns a ``Column`` built only from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
Malformed input gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A term is a maximal run of four or more word characters: Unicode letters,
# Unicode decimal digits and underscore.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{4,}"

# Whole-value patterns of the row model. \A and \z anchor at the very start and
# end, so a trailing newline does not sneak past the way it would with $.
ID_PATTERN = r"\A[A-Z0-9]+\z"
LOCATION_PATTERN = r"\A[A-Za-z ]+\z"
EIGHT_DIGITS = r"\A[0-9]{8}\z"

VERIFIED_BADGE = "Verified Purchase"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dateline(c: ColumnOrName) -> Column:
    """Split 'Reviewed in X on Month d, yyyy' on ' on '; NULL unless it gives exactly two parts."""
    parts = F.split(_col(c), " on ")
    return F.when(F.size(parts) == 2, parts)


def parse_brand(c: ColumnOrName, only_leading_by: bool = False) -> Column:
    """Brand from a byline such as 'by Acme'.

    By default, the text between the first and second 'by', untrimmed (so
    'byBaby Co' gives 'Ba' and 'by Acme' gives ' Acme'); NULL without a 'by'.
    This matches the brands already stored in the lake. With
    ``only_leading_by`` only a leading 'by' and the spaces around it are
    removed ('byBaby Co' gives 'Baby Co').
    """
    if only_leading_by:
        s = _col(c)
        return F.when(s.startswith("by"), F.regexp_replace(s, r"\Aby\s*", ""))
    return F.get(F.split(_col(c), "by"), 1)


def parse_review_count(c: ColumnOrName) -> Column:
    """The 'M with reviews' number of a '..., N total ratings, M with reviews' line, as INT."""
    tail = F.substring_index(_col(c), "total ratings, ", -1)
    number = F.replace(F.substring_index(tail, " with reviews", 1), F.lit(","), F.lit(""))
    return number.try_cast("int")


def strip_commas(c: ColumnOrName) -> Column:
    """Delete every comma (they would break the comma-separated prep files)."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def strip_apostrophes(c: ColumnOrName) -> Column:
    """Delete every ASCII apostrophe (U+0027)."""
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def empty_to_null(c: ColumnOrName) -> Column:
    return F.nullif(_col(c), F.lit(""))


def parse_rating(c: ColumnOrName) -> Column:
    """The first character of '4.5 out of 5 stars' as an integer (so 4); NULL if not a digit."""
    first = F.substring(_col(c), 1, 1)
    return F.when(first.rlike(r"\A[0-9]\z"), first.try_cast("int"))


def clean_location(c: ColumnOrName) -> Column:
    """Country of a 'Reviewed in the X' text: after the last 'Reviewed in ', then after the
    last 'the ', keeping only ASCII letters and spaces, trimmed."""
    after = F.substring_index(F.substring_index(_col(c), "Reviewed in ", -1), "the ", -1)
    return F.trim(F.regexp_replace(after, r"[^a-zA-Z ]", ""))


def parse_review_date(c: ColumnOrName) -> Column:
    """English 'Month d, yyyy' (any case, white-space runs allowed) to 'yyyyMMdd';
    NULL when it is not a real calendar day in that form."""
    squeezed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.date_format(F.try_to_date(squeezed, "MMMM d, yyyy"), "yyyyMMdd")


def parse_verified(c: ColumnOrName) -> Column:
    """True only for exactly 'Verified Purchase'."""
    return _col(c).eqNullSafe(F.lit(VERIFIED_BADGE))


def day_of(c: ColumnOrName) -> Column:
    """The DATE of a 'yyyyMMdd' string; NULL when NULL or not a valid day in that form."""
    s = _col(c)
    return F.when(s.rlike(EIGHT_DIGITS), F.try_to_date(s, "yyyyMMdd"))


def day_timestamp(c: ColumnOrName) -> Column:
    """Midnight TIMESTAMP_NTZ of a 'yyyyMMdd' string; NULL when NULL or invalid."""
    return day_of(c).cast("timestamp_ntz")


def pages_needed(now: ColumnOrName, past: ColumnOrName, per_page: int = 10) -> Column:
    """Listing pages that cover the new reviews: ceil((now - past) / per_page); may be <= 0."""
    diff = _col(now).cast("double") - _col(past).cast("double")
    return F.ceil(diff / F.lit(float(per_page))).cast("int")


def review_terms(c: ColumnOrName) -> Column:
    """ARRAY of the terms of a text, lower-cased after matching; empty for NULL."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))


def batch_path(zone: ColumnOrName, product_id: ColumnOrName, day: ColumnOrName,
               ext: ColumnOrName) -> Column:
    """Object key of one product's daily batch in the per-product file layout."""
    return F.format_string(
        "%s/products/%s/%s-%s-reviews.%s",
        _col(zone), _col(product_id), _col(product_id), _col(day), _col(ext),
    )


def url_product_id(url: ColumnOrName) -> Column:
    """Text between the first '/product-reviews/' and the next '/'; NULL without either."""
    u = _col(url)
    pattern = r"\A.*?/product-reviews/([^/]*)/"
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1))


def url_page_no(url: ColumnOrName) -> Column:
    """The integer right after the first 'pageNumber='; NULL when absent or not a number."""
    u = _col(url)
    digits = F.regexp_extract(u, r"\A.*?pageNumber=([0-9]*)", 1)
    return F.when(u.contains("pageNumber=") & (digits != ""), digits.try_cast("int"))


def listing_url(product_id: ColumnOrName, page_no: ColumnOrName,
                site: str = "https://shop.example") -> Column:
    """Request URL of one listing page, newest reviews first."""
    return F.concat(F.lit(f"{site}/product-reviews/"), _col(product_id),
                    F.lit("/?sortBy=recent&pageNumber="), _col(page_no).cast("string"))
