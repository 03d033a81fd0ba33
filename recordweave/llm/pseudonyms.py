"""Format-preserving pseudonyms for personal data in text, as built-in SQL functions only.

Validated numbers and dates are permuted within their own format by a keyed
Feistel network, so a card number becomes another valid card number, a date
another date, and equal values stay equal in all documents.  Each round adds a
keyed digest of one half to the other, modulo the size of that half, which maps
the set of valid values onto itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read

ROUNDS = 8

# What may be personal data; a number or date that fails its validation stays as it is.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\d|\.\d)"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])"
SLASH_DATE = r"(?<![\d/])\d\d/\d\d/(?:19|20)\d\d(?![\d/])"
DOT_DATE = r"(?<![\d.])\d\d\.\d\d\.(?:19|20)\d\d(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
# Country codes of one and two digits; all others have three.
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
# Digits after the codes of countries whose numbers have one length.  Any other number ends with a long group of
# digits or has 8 to 15 digits in all.
NATIONAL = {10: "1|7|39|44|52|57|63|90|91", 9: "27|31|33|34|41|48|61|351|380|420", 8: "45|47|65", 11: "86"}
ABROAD = (r"(?<![\w+])\+(?:" + "|".join(rf"(?:{codes})(?:[ .()-]{{0,2}}\d){{{size}}}" for size, codes in NATIONAL.items())
          + r"|\d(?:[ .()-]{0,2}\d){1,6}?[ .()-]{1,2}\d{6,8}|\d(?:[ .()-]{0,2}\d){7,14})(?!\d|[.-]\d)")
PHONE = "|".join((r"(?:(?<![\d+])\+\d{1,3}[ .-]?\(?|(?<![\d+])\()\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)", ABROAD,
                  *(rf"(?<![\d{mark}])(?:1{mark})?\d{{3}}{mark}\d{{3}}{mark}\d{{4}}(?!\d|{mark}\d)" for mark in (r"\-", r"\.")),
                  r"(?<!\d)(?<!\d )(?:1 )?\d{3} \d{3} \d{4}(?!\d)"))
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
SECRET = r"(?<=(?:token|secret|key|password) ?[=:] ?\"?)(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])"
PERSONAL = "|".join((EMAIL, ADDRESS, ISO_DATE, SLASH_DATE, DOT_DATE, SOCIAL, PHONE, CARD, "(?i:" + SECRET + ")"))


def _digest(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number of ``parts``."""
    text = F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permuted(key: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """The pair ``left`` (below ``lefts``) and ``right`` (below ``rights``) after a keyed permutation of all pairs."""
    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        even = i % 2 == 0
        return F.struct(F.when(even, (a + _digest(key, lefts, rights, i, b)) % lefts).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + _digest(key, lefts, rights, i, a)) % rights).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _permuted_digits(key: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 18)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    rest = size - half
    pair = permuted(key, digits.substr(F.lit(1), half), digits.substr(half + 1, rest),
                    F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"))
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    def at(i: Column) -> Column:
        char = shape.substr(i, F.lit(1))
        place = F.length(F.regexp_replace(shape.substr(F.lit(1), i), r"[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), digits.substr(place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), at), "")


def _card(key: str, digits: Column) -> Column:
    body = _permuted_digits(key, digits.substr(F.lit(1), F.length(digits) - 1))
    last = F.array(*[F.lit(str(d)) for d in range(10)])
    return _let(body, lambda b: F.concat(b, F.filter(last, lambda d: F.call_function("luhn_check", F.concat(b, d)))[0]))


def _address(key: str, value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    size = F.lit(65536).cast("long")
    pair = permuted(key, parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size)
    octets = _let(pair, lambda p: F.concat_ws(".", *[x.cast("string") for h in ("a", "b") for x in (F.floor(p[h] / 256), p[h] % 256)]))
    return F.when(F.forall(parts, lambda p: p < 256), octets).otherwise(value)


def _social(key: str, value: Column) -> Column:
    area, group, serial = (value.substr(a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    # Valid areas are 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999.
    left = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    pair = permuted(key, left, serial - 1, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"))

    def shown(p: Column) -> Column:
        place = F.floor(p["a"] / 99)
        number = place + F.when(place >= 665, 2).otherwise(1)
        return F.concat_ws("-", F.lpad(number.cast("string"), 3, "0"), F.lpad((p["a"] % 99 + 1).cast("string"), 2, "0"),
                           F.lpad((p["b"] + 1).cast("string"), 4, "0"))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _let(pair, shown)).otherwise(value)


def _moved(key: str, date: Column) -> Column:
    """Another date of the same century: 1901-2000 has 75 * 487 days, 1801-1900 and 2001-2100 have 92 * 397."""
    year = F.year(date)
    first = F.when(year > 2000, F.lit("2001-01-01")).when(year > 1900, F.lit("1901-01-01")).otherwise(F.lit("1801-01-01")).cast("date")
    leap = (year > 1900) & (year <= 2000)
    lefts, rights = F.when(leap, 75).otherwise(92).cast("long"), F.when(leap, 487).otherwise(397).cast("long")
    day = F.datediff(date, first)
    pair = permuted(key, F.floor(day / rights), day % rights, lefts, rights)
    return _let(pair, lambda p: F.date_add(first, (p["a"] * rights + p["b"]).cast("int")))


def _date(key: str, value: Column, pattern: str) -> Column:
    date = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    return F.coalesce(F.when(date.isNotNull(), F.date_format(_moved(key, date), pattern)), value)


def _slash_date(key: str, value: Column) -> Column:
    """A date with the month first or, where that is none, with the day first.

    The latter is moved on until its day cannot be a month either, so that no
    two dates get the same pseudonym.
    """
    date = F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).cast("date")
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), date, lambda d, i: F.when((i > 1) & (F.dayofmonth(d) > 12), d).otherwise(_moved(key, d)))
    return (F.when(value.substr(1, 2) <= "12", _date(key, value, "MM/dd/yyyy"))
            .when(date.isNotNull(), F.date_format(moved, "dd/MM/yyyy")).otherwise(value))


def _letters(key: str, value: Column) -> Column:
    """The part before ``@`` with each letter and digit drawn anew from a keyed digest; the domain stays."""
    local = F.split(value, "@")[0]
    digest = F.concat(*[F.sha2(F.concat(F.lit(f"{key}:{i}:"), F.lower(value)), 256) for i in range(2)])

    def at(i: Column) -> Column:
        char, number = local.substr(i, F.lit(1)), F.conv(digest.substr(2 * i - 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(char.rlike("[0-9]"), (number % 10).cast("string"))
                .when(char.rlike("[A-Za-z]"), F.char(number % 26 + 97)).otherwise(char))

    return F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(local)), at), ""), F.lit("@"), F.split(value, "@")[1])


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one value found by ``PERSONAL``; the value itself if it is not valid."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    code = F.length(F.regexp_extract(digits, rf"^(?:{COUNTRY}|\d{{3}})", 0))
    kept = F.when(value.startswith("+"), code).otherwise(F.length(digits) - 10)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _letters(key, value))
            .when(value.rlike(r"^[0-9a-fA-F]{32,64}$"), F.sha2(F.concat(F.lit(key), value), 256).substr(F.lit(1), F.length(value)))
            .when(whole(ADDRESS), _address(key, value))
            .when(whole(ISO_DATE), _date(key, value, "yyyy-MM-dd"))
            .when(whole(SLASH_DATE), _slash_date(key, value))
            .when(whole(DOT_DATE), _date(key, value, "dd.MM.yyyy"))
            .when(whole(SOCIAL), _social(key, value))
            .when(whole(PHONE), _refilled(value, F.concat(digits.substr(F.lit(1), kept), _permuted_digits(key, digits.substr(kept + 1, F.length(digits) - kept)))))
            .when(F.call_function("luhn_check", digits), _refilled(value, _card(key, digits))).otherwise(value))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced by pseudonyms under ``key``.

    Covers e-mail and IPv4 addresses, phone, payment card and social security
    numbers, dates, and hexadecimal secrets after a word such as ``token``.
    Everything else, a null text included, stays as it is, and so do all other
    columns and repeated rows.  One key gives one value the same pseudonym in
    every text; keep it secret, since it also allows to turn numbers back.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(PERSONAL), 0), lambda v: pseudonym(key, v))
    joined = F.zip_with(F.split("text", PERSONAL, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn("text", F.when(F.col("text").rlike(PERSONAL), F.array_join(joined, "")).otherwise(F.col("text")))


def pseudonymised_documents(spark: SparkSession, location: str, key: str = "recordweave") -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    return pseudonymised(read(spark, location, "documents").select("doc_id", "text"), key)
