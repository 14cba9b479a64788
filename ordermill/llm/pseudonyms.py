"""Replacing personal data by keyed pseudonyms of the same format.

Numbers and dates are validated, then permuted within their format by a
Feistel network: the halves of a number are mixed in turn with a keyed hash
of the other half. The permutation is one to one, so equal values stay equal
in every document and different ones stay different.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import documents

ROUNDS = 8

# Setting of the session that holds the secret key.
KEY_SETTING = "spark.ordermill.pseudonymKey"

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![.]?\d)"
_ISO_DATE = r"\d{4}-\d{2}-\d{2}(?!\d)"
_DAY_FIRST = r"\d{2}/\d{2}/\d{4}(?!\d)"
_SOCIAL = r"\d{3}-\d{2}-\d{4}(?!\d)"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
_CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
_ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
_SECRET = r"(?i:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?[^\s\"']{6,}"

_CANDIDATE = "(?<![A-Za-z0-9._%+-])(?:" + "|".join(
    (_ACCESS_KEY, _SECRET, _ISO_DATE, _DAY_FIRST, _ADDRESS, _SOCIAL, _PHONE, _CARD, _EMAIL)) + ")"

# Days in one cycle of permuted dates: 270 * 270, from 1900-01-01 to 2099-08-04.
_DATE_SIDE = 270


def _number(text: Column) -> Column:
    return F.conv(F.substring(text, 1, 15), 16, 10).cast("long")


def _keyed(key: str, *parts: Column) -> Column:
    """Hex digits of a keyed hash."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts), F.lit(key)), 256)


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: Column) -> Column:
    """Struct (a, b) of the permuted halves: ``left`` below ``left_size`` and ``right`` below ``right_size``."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def mixed(state: Column, turn: Column) -> Column:
        a, b = state["a"], state["b"]
        own = turn % 2 == 0
        add = _number(_keyed(key, kind, turn, F.when(own, b).otherwise(a)))
        return F.struct(F.when(own, F.pmod(a + add, left_size.cast("long"))).otherwise(a).cast("long").alias("a"),
                        F.when(own, b).otherwise(F.pmod(b + add, right_size.cast("long"))).cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), "0").cast("long")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A one-to-one keyed change of a string of 2 to 36 digits into one of equal length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    sides = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size),
                     _power(half), _power(size - half), key, F.concat(F.lit(kind), size.cast("string")))
    return F.aggregate(F.array(sides), F.lit(""), lambda text, x: F.concat(
        F.lpad(x["a"].cast("string"), half.cast("int"), "0"), F.lpad(x["b"].cast("string"), (size - half).cast("int"), "0")))


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by ``digits``."""
    def at(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        seen = F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, seen, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")


def _luhn(digits: Column, doubled: int) -> Column:
    """Luhn sum where every second digit from the right is doubled, the last one if ``doubled`` is 0."""
    def term(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), term), F.lit(0), lambda a, b: a + b)


def _with_value(value: Column, change: Callable[[Column], Column]) -> Column:
    """``change`` applied to ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), change), 1)


def _card(text: Column, key: str) -> Column:
    def change(digits: Column) -> Column:
        body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = _with_value(body, lambda b: F.concat(b, F.pmod(-_luhn(b, 0), F.lit(10)).cast("string")))
        return F.when(_luhn(digits, 1) % 10 == 0, _refilled(text, checked)).otherwise(text)

    return _with_value(F.regexp_replace(text, r"\D", ""), change)


def _date(text: Column, pattern: str, key: str) -> Column:
    first = F.lit("1900-01-01").cast("date")
    cycle = _DATE_SIDE * _DATE_SIDE

    def change(days: Column) -> Column:
        place = F.pmod(days, F.lit(cycle))
        sides = _feistel(F.floor(place / _DATE_SIDE), place % _DATE_SIDE, F.lit(_DATE_SIDE), F.lit(_DATE_SIDE), key, F.lit("date"))
        moved = _with_value(sides, lambda s: (days - place + s["a"] * _DATE_SIDE + s["b"]).cast("int"))
        return F.coalesce(F.date_format(F.date_add(first, moved), pattern), text)

    return _with_value(F.datediff(F.try_to_timestamp(text, F.lit(pattern)), first), change)


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))

    def change(p: Column) -> Column:
        sides = _feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536), key, F.lit("address"))
        joined = _with_value(sides, lambda s: F.concat_ws(
            ".", *(F.floor(s[h] / 256).cast("string") if high else (s[h] % 256).cast("string")
                   for h in ("a", "b") for high in (True, False))))
        return F.when(F.array_max(p) <= 255, joined).otherwise(text)

    return _with_value(parts, change)


def _secret(text: Column, key: str) -> Column:
    name = F.regexp_extract(text, r"^(\w+\s?[=:]\s?[\"']?)", 1)
    size = F.length(text) - F.length(name)
    return F.concat(name, F.substring(F.repeat(_keyed(key, F.substring(text, F.length(name) + 1, size)),
                                               F.ceil(size / 64).cast("int")), F.lit(1), size))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match; the match itself where it is not valid."""
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    plain = lambda kind: _refilled(text, permute_digits(F.regexp_replace(text, r"\D", ""), key, kind))
    code = F.regexp_extract(text, r"^(\+\d{1,3}[ .-]?)?", 0)
    national = F.substring(text, F.length(code) + 1, F.length(text))
    phone = F.concat(code, _refilled(national, permute_digits(F.regexp_replace(national, r"\D", ""), key, "phone")))
    return (F.when(text.contains("@") & whole(_EMAIL), F.concat(F.lit("user"), F.substring(_keyed(key, F.lower(text)), 1, 12), F.lit("@example.invalid")))
            .when(text.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(_keyed(key, text), 1, 16))))
            .when(text.rlike(r"^[A-Za-z]"), _secret(text, key))
            .when(whole(_ISO_DATE), _date(text, "yyyy-MM-dd", key))
            .when(whole(_DAY_FIRST), _date(text, "dd/MM/yyyy", key))
            .when(whole(_ADDRESS), _address(text, key))
            .when(whole(_SOCIAL), plain("social"))
            .when(whole(_PHONE), phone)
            .otherwise(_card(text, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    Found are e-mail and IPv4 addresses, telephone and social security
    numbers, payment cards (with a right check digit), dates, access keys
    and passwords or tokens after their name in any case. Numbers and dates keep their
    format; addresses of people and secrets become keyed digests. A NULL text
    stays NULL; a text without matches, or with invalid ones, stays as it is.
    """
    found = F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0))
    between = F.split("text", _CANDIDATE, -1)
    changed = F.array_append(F.transform(found, lambda m: pseudonym(m, key)), F.lit(""))
    joined = F.array_join(F.zip_with(between, changed, lambda gap, new: F.concat(gap, new)), "")
    return docs.withColumn("text", F.when(F.col("text").rlike(_CANDIDATE), joined).otherwise(F.col("text")))


def session_key(spark: SparkSession) -> str:
    """The secret key that the session's setting ``spark.ordermill.pseudonymKey`` holds.

    Who knows the key can undo the pseudonyms. Without the setting a random
    key is drawn for the session: pseudonyms then link documents within the
    session, but not across sessions.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, under the session's key."""
    return pseudonymize(documents(spark, folder).select("doc_id", "text"), session_key(spark))
