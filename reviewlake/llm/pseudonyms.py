"""Pseudonyms for personal numbers and dates that keep their format and stay linked.

A keyed Feistel network permutes the values of one format among themselves. So a
card number becomes another number with the same checksum, a date another date,
and equal values get equal pseudonyms in all documents, without a table of them.
Who has the key can undo the permutation; without it, nobody can.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names and their parts are as long as mail addresses can have them, which also bounds the search.
EMAIL = r"[\p{L}\p{N}_.+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,126}"
SECRET = r"\b[0-9a-fA-F]{32,64}\b"
ADDRESS = r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b"
DATE = r"\b(?:19|20)\d\d[-/.](?:0[1-9]|1[0-2])[-/.](?:0[1-9]|[12]\d|3[01])\b"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}\b"
#: Groups of four can hold a card among other numbers.
NUMBER = r"\b\d{4}(?:[ -]\d{4}){3,}\b|\b\d{9,19}\b"
ANY = "|".join((EMAIL, SECRET, ADDRESS, DATE, PHONE, NUMBER))

#: The dates permuted among themselves: 17 * 4297 days, to the end of 2099.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
ROUNDS = 8
#: A text in parts, of which some are personal values.
PARTS = "array<struct<value:string,personal:boolean>>"


def hidden(spark: SparkSession, key: str) -> Column:
    """``key`` as a column whose value no query plan, and so no event log, shows."""
    return spark.createDataFrame([(key,)], "key string").scalar()


def _permute(value: Column, low: Column, high: Column, kind: Column, key: Column, undo: bool) -> Column:
    """Permute the integers from 0 to ``low * high - 1`` by a Feistel network of two halves."""
    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, kind, i, half), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") * (-1 if undo else 1)

    def turn(at: Column, i: Column) -> Column:
        return F.struct(
            F.when(i % 2 == 0, F.pmod(at["a"] + noise(i, at["b"]), low)).otherwise(at["a"]).alias("a"),
            F.when(i % 2 == 1, F.pmod(at["b"] + noise(i, at["a"]), high)).otherwise(at["b"]).alias("b"))

    a = F.pmod(value, low)
    start = F.struct(a.alias("a"), F.call_function("div", value - a, low).alias("b"))
    rounds = range(ROUNDS)[::-1 if undo else 1]
    return F.aggregate(F.array(*map(F.lit, rounds)), start, turn, lambda at: at["b"] * low + at["a"])


def _permute_digits(digits: Column, kind: str, key: Column, undo: bool) -> Column:
    """Permute strings of up to 18 digits among those of the same length."""
    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")

    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    value = _permute(digits.cast("long"), power(half), power(n - half), F.concat(F.lit(kind), n), key, undo)
    return F.lpad(value.cast("string"), n, F.lit("0"))


def _checksum(digits: Column) -> Column:
    """The Luhn sum of the digits before a check digit."""
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0), lambda d, i: F.when(
        i % 2 == 1, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _is_valid(number: Column) -> Column:
    """Whether the last digit is the Luhn check digit of those before it."""
    digits = F.regexp_replace(number, r"\D", "")
    n = F.length(digits)
    return (_checksum(F.substring(digits, F.lit(1), n - 1)) + F.substring(digits, n, F.lit(1)).cast("int")) % 10 == 0


def _part(value: Column, personal: bool) -> Column:
    return F.struct(value.alias("value"), F.lit(personal).alias("personal"))


def _number_parts(found: Column) -> Column:
    """The parts of a match of ``NUMBER``: valid numbers are personal, all others are not."""
    def add(parts: Column, group: Column) -> Column:
        parts = F.concat(parts, F.array(_part(group, False)))
        last = F.slice(parts, -4, 4)
        card = F.array_join(F.transform(last, lambda part: part["value"]), "")
        whole = (F.size(last) == 4) & ~F.exists(last, lambda part: part["personal"])
        return F.when(whole & _is_valid(card), F.concat(
            F.slice(parts, F.lit(1), F.size(parts) - 4), F.array(_part(card, True)))).otherwise(parts)

    none = F.array().cast(PARTS)
    return (F.when(found.rlike("[ -]"), F.aggregate(F.regexp_extract_all(found, F.lit(r"\d+[ -]?"), 0), none, add))
            .otherwise(F.array(F.struct(found.alias("value"), _is_valid(found).alias("personal")))))


def _with_digits(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order."""
    return F.array_join(F.zip_with(F.split(found, r"\d"), F.regexp_extract_all(digits, F.lit(r"\d"), 0),
                                   lambda between, d: F.concat(between, F.coalesce(d, F.lit("")))), "")


def pseudonym(found: Column, key: Column, undo: bool = False) -> Column:
    """The pseudonym of one personal value, or with ``undo`` the value of a pseudonym.

    - Numbers of 9 to 19 digits, and cards in groups of four, stay right or wrong by the Luhn check.
    - Telephone numbers keep what stands before their last nine digits.
    - IPv4 addresses and dates from 1900 to 2099 become others. An impossible date stays.
    - Mail addresses keep their domain, and long hexadecimal secrets their length. These two
      are keyed digests and can't be undone.
    """
    digits = F.regexp_replace(found, r"\D", "")
    n = F.length(digits)
    body, check = F.substring(digits, F.lit(1), n - 1), F.substring(digits, n, F.lit(1)).cast("int")
    new = _permute_digits(body, "number", key, undo)
    number = F.concat(new, F.pmod(_checksum(body) + check - _checksum(new), F.lit(10)).cast("string"))
    phone = F.concat(F.substring(digits, F.lit(1), n - 9),
                     _permute_digits(F.substring(digits, F.greatest(n - 8, F.lit(1)), F.lit(9)), "phone", key, undo))

    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    half = F.lit(1 << 16).cast("long")
    address = _permute(F.aggregate(octets, F.lit(0).cast("long"), lambda a, b: a * 256 + b),
                       half, half, F.lit("address"), key, undo)
    address = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))),
                                       lambda by: (F.call_function("shiftright", address, by) % 256).cast("string")), ".")

    day = F.datediff(F.try_to_date(F.regexp_replace(found, r"[/.]", "-"), "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    low, high = (F.lit(x).cast("long") for x in DAYS)
    date = F.date_add(F.lit(FIRST_DAY), _permute(day.cast("long"), low, high, F.lit("date"), key, undo).cast("int"))

    digest = F.sha2(F.concat_ws("|", key, found), 256)
    secret = F.substring(digest, F.lit(1), F.length(found))
    return (F.when(found.contains("@"), F.concat(F.substring(digest, 1, 12), F.regexp_extract(found, "@.*", 0)))
            .when(found.rlike(f"^{SECRET}$"), F.when(found == F.upper(found), F.upper(secret)).otherwise(secret))
            .when(found.rlike(f"^{ADDRESS}$"), address)
            .when(found.rlike(f"^{DATE}$"), F.coalesce(_with_digits(found, F.date_format(date, "yyyyMMdd")), found))
            .when(found.startswith("+"), _with_digits(found, phone))
            .otherwise(_with_digits(found, number)))


def pseudonymise(docs: DataFrame, key: Column) -> DataFrame:
    """(doc_id, text, n_replaced): every text with its personal values replaced.

    Numbers of 9 to 19 digits, and cards in groups of four, are personal only if their Luhn check
    holds. Texts without any such value stay as they are, and null stays null. One row per row of ``docs``.
    """
    text = F.col("text")
    found = F.when(text.rlike(r"\d|@"), F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(F.array().cast("array<string>"))
    none = F.array().cast(PARTS)
    parts = F.flatten(F.zip_with(F.split(text, ANY), "found", lambda between, x: F.concat(
        F.array(_part(between, False)),
        F.when(x.isNull(), none).when(x.rlike(f"^(?:{NUMBER})$"), _number_parts(x)).otherwise(F.array(_part(x, True))))))
    new = F.transform("parts", lambda part: F.when(part["personal"], pseudonym(part["value"], F.col("key"))).otherwise(part["value"]))
    n_replaced = F.size(F.filter("parts", lambda part: part["personal"]))
    return (docs.select("doc_id", "text", found.alias("found"), key.alias("key"))
            .select("doc_id", "text", "key", F.when(F.size("found") > 0, parts).otherwise(none).alias("parts"))
            .select("doc_id", F.when(F.size("parts") > 0, F.array_join(new, "")).otherwise(text).alias("text"),
                    n_replaced.alias("n_replaced")))


def pseudonymise_documents(spark, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values.

    The key comes from the session setting ``spark.reviewlake.pseudonymKey``. Without it, one is drawn at
    random and not kept: equal values are then linked within the result only, and nobody can undo them.
    """
    key = spark.conf.get("spark.reviewlake.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(spark.read.parquet(f"{tables_dir}/documents.parquet"), hidden(spark, key))
