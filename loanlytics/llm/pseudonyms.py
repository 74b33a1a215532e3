"""Pseudonyms for personal numbers and dates that keep their format.

Card numbers, phone numbers, IP addresses and dates are first validated, then
replaced by the value to which a keyed Feistel network permutes them among
all values of their format. Equal values get equal pseudonyms in every
document, different values never collide, and the key's holder can reverse
them. Card numbers keep a right check digit, dates remain dates. Mail addresses
have no fixed format to permute: they become a keyed digest at example.com.

Formats: card numbers of 13 to 19 digits, in groups set apart by one space or
hyphen or in one piece, also beside other numbers; phone numbers with + and
country code, or as written at home in French (06 12 34 56 78), German
(030 12345678), Spanish (612 345 678) and American (755-555-0100) texts; IPv4
addresses; dates as yyyy-mm-dd or with a four-digit year last, after / . or -.
Those are read with the day first unless only the month can be. Home numbers of
Spain and America in one piece look like any other number and are left alone,
as are dates with a two-digit year or a month's name.

Reversing finds values by the same rules. It doesn't bring back leading zeros
that a date lacked, and other digits right beside a card number can, rarely,
form a valid number with its pseudonym, which is then reversed instead.

Defined results: a null text stays null; a text without personal data is
unchanged; numbers that fail validation (check digit, an octet above 255, the
30th of February) are left alone; an empty table gives an empty result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus
from loanlytics.llm.words import bind, positions

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])"
YEAR_LAST = r"(?<![\d./-])\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4}(?![\d/-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"

# With country code: nine digits in France and Spain, groups of 3, 3 and 4, and all other lengths.
PHONE = (r"\+(?:3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?!\d)|\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         r"|[2-9]\d{0,2}(?:[ .-]?\(0\))?[ .-]?\(?\d{1,5}\)?(?:[ ./-]?\d){5,9}(?!\d))")
HOME_PHONE = (r"(?<![\d+])(?<!\d[.-])(?:0[1-9](?:[ .-]?\d{2}){4}"
              r"|\(?0[1-9]\d{1,3}\)?(?: ?[/-] ?| )(?:\d{5,8}|\d{3,4}(?:[ -]\d{2,4}){1,2})"
              r"|[6-9]\d{2}[ .-](?:\d{3}[ .-]\d{3}|\d{2}[ .-]\d{2}[ .-]\d{2})"
              r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!-?\d)")
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Digits that can begin or end a card number: no other digit touches them.
FIRST_DIGIT = r"(?<!\d)(?<!\d\.)"
CARD_DIGITS = range(13, 20)
CARD_RUN = FIRST_DIGIT + r"(?=(\d(?:[ -]?\d){12,18}(?!\d)))"
# The lengths that most issuers use.
USUAL_CARD = r"^(?:(?:4\d|5[0-5]|2[2-7]|35|6\d)\d{14}|3[47]\d{13}|3[0689]\d{12})$"

# the look ahead skips all other characters at once
NUMBERS = rf"(?=[+(\d])(?:{DATE}|{YEAR_LAST}|{ADDRESS}|{PHONE}|{HOME_PHONE})"

ROUNDS = 8

# 400 years of the Gregorian calendar are 146,097 days, which is 189 x 773.
FIRST_DAY = "1800-01-01"
DAY_HALVES = (189, 773)


def permute(value: Column, halves: tuple[int | Column, int | Column], key: str, purpose: str, reverse: bool = False) -> Column:
    """Keyed permutation of the numbers 0 .. halves[0] * halves[1] - 1."""
    first, second = halves

    def step(state: Column, number: Column) -> Column:
        def moved(half: Column, other: Column, size: int) -> Column:
            digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(purpose), number, other), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % size
            return F.pmod(half - shift if reverse else half + shift, F.lit(size))

        even = number % 2 == 0
        return F.struct(
            F.when(even, moved(state["a"], state["b"], first)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved(state["b"], state["a"], second)).alias("b"))

    order = range(ROUNDS - 1, -1, -1) if reverse else range(ROUNDS)
    value = value.cast("bigint")
    start = F.struct(F.floor(value / second).cast("bigint").alias("a"), (value % second).alias("b"))
    return F.aggregate(F.array(*map(F.lit, order)), start, step, lambda state: state["a"] * second + state["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_sum(digits: Column) -> Column:
    """Checksum of a number whose last digit is its check digit."""
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(positions(F.length(digits)), F.lit(0), lambda total, i: total + weighed(i))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    def character(i: Column, new: Column) -> Column:
        old = F.substring(form, i + 1, F.lit(1))
        nth = F.length(_digits(F.substring(form, F.lit(1), i + 1)))
        return F.when(old.rlike(r"\d"), F.substring(new, nth, F.lit(1))).otherwise(old)

    return bind(digits, lambda new: F.array_join(
        F.transform(positions(F.length(form)), lambda i: character(i, new)), ""))


def _new_card(found: Column, key: str, reverse: bool) -> Column:
    """The issuer's six digits stay, those up to the check digit are permuted."""
    def replaced(digits: Column) -> Column:
        length = F.length(digits) - 7
        powers = F.array(*[F.lit(10 ** k).cast("bigint") for k in range(8)])
        halves = F.get(powers, F.shiftright(length, 1)), F.get(powers, length - F.shiftright(length, 1))
        body = permute(F.substring(digits, F.lit(7), length), halves, key, "card", reverse)
        new = F.lpad(body.cast("string"), length, F.lit("0"))
        return bind(F.concat(F.substring(digits, 1, 6), new), lambda n: F.concat(
            n, F.pmod(-_luhn_sum(F.concat(n, F.lit("0"))), F.lit(10)).cast("string")))

    return bind(_digits(found), lambda d: F.when(_luhn_sum(d) % 10 == 0, _refilled(found, replaced(d))).otherwise(found))


def _card_numbers(text: Column) -> Column:
    """The stretches of digit groups in a text that have a card number's length and a right check digit.

    Of two that overlap, the one with its issuer's usual length counts.
    """
    def stretches(run: Column) -> Column:
        return F.array(*[F.regexp_extract(run, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in CARD_DIGITS])

    def is_usual(card: Column) -> Column:
        return _digits(card).rlike(USUAL_CARD)

    runs = F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_RUN), F.lit(1)))
    valid = F.filter(F.array_distinct(F.flatten(F.transform(runs, stretches))),
                     lambda card: (card != "") & (_luhn_sum(_digits(card)) % 10 == 0))
    return bind(valid, lambda cards: bind(F.filter(cards, is_usual), lambda usual: F.concat(usual, F.filter(
        cards, lambda card: ~is_usual(card) & ~F.exists(usual, lambda other: card.contains(other))))))


def _personal(text: Column) -> Column:
    """Pattern of all personal data in a text; its card numbers are part of the pattern."""
    return bind(_card_numbers(text), lambda cards: F.when(F.size(cards) > 0, F.concat(
        F.lit(f"{EMAIL}|{FIRST_DIGIT}(?:"), F.array_join(cards, "|"), F.lit(rf")(?!\d)|{NUMBERS}"))
    ).otherwise(F.lit(f"{EMAIL}|{NUMBERS}")))


def _new_phone(found: Column, key: str, reverse: bool) -> Column:
    """Country code, leading 0 and the digit after them stay; of American numbers, all ten digits are permuted.

    A number gets the same new digits with its country code and without.
    """
    def replaced(digits: Column) -> Column:
        code = F.when(found.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(0)
        trunk = F.when(F.substring(digits, code + 1, F.lit(1)) == "0", 1).otherwise(0)
        home = F.length(digits) - code - trunk
        american = (home == 10) & (trunk == 0) & ((code == 0) | digits.startswith("1"))
        return bind(F.when(american, home).otherwise(home - 1), lambda n: permuted(digits, n))

    def permuted(digits: Column, n: Column) -> Column:
        powers = F.array(*[F.lit(10 ** k).cast("bigint") for k in range(9)])
        halves = F.get(powers, F.shiftright(n, 1)), F.get(powers, n - F.shiftright(n, 1))
        new = permute(F.substring(digits, F.length(digits) - n + 1, n), halves, key, "phone", reverse)
        return F.concat(F.substring(digits, F.lit(1), F.length(digits) - n), F.lpad(new.cast("string"), n, F.lit("0")))

    return bind(_digits(found), lambda d: _refilled(found, replaced(d)))


def _new_address(found: Column, key: str, reverse: bool) -> Column:
    def replaced(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part)
        return bind(permute(number, (1 << 16, 1 << 16), key, "address", reverse), lambda n: F.concat_ws(
            ".", *[F.shiftright(n, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)]))

    return bind(F.transform(F.split(found, r"\."), lambda part: part.cast("bigint")),
                lambda parts: F.when(F.array_max(parts) < 256, replaced(parts)).otherwise(found))


def _moved_date(date: Column, key: str, reverse: bool, late: bool = False) -> Column:
    """The date that another one becomes, null outside the 400 years; ``late`` keeps days after the 12th among themselves."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(number: Column) -> Column:
        return permute(number, DAY_HALVES, key, "date", reverse)

    def again(number: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(first, number.cast("int"))) > 12, number).otherwise(moved(number))

    def new(number: Column) -> Column:
        # three of five days are late: so many steps always find one
        return F.aggregate(positions(F.lit(99)), moved(number), again) if late else moved(number)

    return bind(F.datediff(date, first), lambda number: F.when(
        number.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), F.date_add(first, new(number).cast("int"))))


def _new_date(found: Column, key: str, reverse: bool) -> Column:
    return F.coalesce(_moved_date(found.try_cast("date"), key, reverse).cast("string"), found)


def _new_year_last(found: Column, key: str, reverse: bool) -> Column:
    """A date whose year comes last; one that only the month can begin becomes another such date."""
    def part(i: int) -> Column:
        return F.lpad(F.get(F.split(found, "[./-]"), F.lit(i)), 2 if i < 2 else 4, "0")

    def read(day: int, month: int) -> Column:
        return F.concat_ws("-", part(2), part(month), part(day)).try_cast("date")

    def written(date: Column, form: str) -> Column:
        padded = F.date_format(date, form)
        text = F.when(found.rlike(r"^\d\d.\d\d."), padded).otherwise(F.regexp_replace(padded, r"\b0(?=\d/)", ""))
        return F.regexp_replace(text, F.lit("/"), F.regexp_extract(found, "[./-]", 0))

    return F.coalesce(written(_moved_date(read(0, 1), key, reverse), "dd/MM/yyyy"),
                      F.when(read(0, 1).isNull(), written(_moved_date(read(1, 0), key, reverse, late=True), "MM/dd/yyyy")),
                      found)


def _new_value(found: Column, key: str, reverse: bool) -> Column:
    mail = found if reverse else F.concat(
        F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("mail"), F.lower(found)), 256), 1, 16),
        F.lit("@example.com"))
    return (F.when(found.contains("@"), mail)
            .when(found.rlike(f"^{DATE}$"), _new_date(found, key, reverse))
            .when(found.rlike(f"^{YEAR_LAST}$"), _new_year_last(found, key, reverse))
            .when(found.rlike(f"^{ADDRESS}$"), _new_address(found, key, reverse))
            .when(found.startswith("+") | found.rlike(f"^{HOME_PHONE}$"), _new_phone(found, key, reverse))
            .otherwise(_new_card(found, key, reverse)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", reverse: bool = False) -> DataFrame:
    """(row, text, n_replaced): each row of ``docs`` as a struct, its new text and how many values changed.

    ``reverse`` restores all but mail addresses.
    """
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"),
                        _personal(docs[text]).alias("personal"))
    found = found.withColumn("old", F.regexp_extract_all("text", F.col("personal"), F.lit(0)))
    replaced = found.select("row", "text", "personal", "old", F.when(F.size("old") > 0, F.transform(
        "old", lambda value: _new_value(value, key, reverse))).alias("new"))
    parts = F.zip_with(F.split("text", F.col("personal"), -1), "new",
                       lambda part, value: F.concat(part, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("old", "new", lambda old, new: old != new), lambda x: x))
    return replaced.select("row", F.when(F.size("old") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"),
                           F.when(F.size("old") > 0, changed).otherwise(0).cast("bigint").alias("n_replaced"))


def pseudonymise_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the argument or the session setting
    ``spark.loanlytics.pseudonymKey``. Without either, a new random key links
    equal values within this run only.
    """
    key = key or spark.conf.get("spark.loanlytics.pseudonymKey", None) or secrets.token_hex(32)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key).select("row.doc_id", "text", "n_replaced")
