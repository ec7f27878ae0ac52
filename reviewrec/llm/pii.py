"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their format's own check (card numbers, phone numbers, IPv4
addresses, social security numbers) and calendar dates are permuted by a keyed
Feistel network within their format: a card number becomes another valid card
number with the same spacing. E-mail addresses and credentials have no numeric
format and become keyed digests. The same value gives the same pseudonym in
every document, so records stay linked. Everything runs as Spark SQL functions.

Dates are recognised as 1980-05-12, and with the day or month first as 12.05.1980,
12/5/1980 or 12-05-1980; those with a month's name are not. Phone numbers are
recognised with a country code after a plus sign, and without one if grouped 3-3-4.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths stop at what mail allows, so that no run of characters is read again and again.
EMAIL = r"(?<![\w\p{L}])[\w\p{L}][\w\p{L}.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,63}"
CREDENTIAL_NAME = r"\b(?i:password|passwd|secret|token|api_?key)\s*"
#: Behind a colon, a word without a digit is taken for prose.
CREDENTIAL = (r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
              rf"|{CREDENTIAL_NAME}(?:=\s*[\"']?|:\s*[\"']?(?=[A-Za-z+/_-]*+\d))[0-9A-Za-z+/_-]{{8,}}+[\"']?")
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
DAY_FIRST = rf"(?<!\d)(?<!\d[./-])(?:{DAY}\.{MONTH}\.|{DAY}/{MONTH}/|{DAY}-{MONTH}-){YEAR}(?![\d/-]|\.\d)"
MONTH_FIRST = rf"(?<!\d)(?<!\d[./-])(?:{MONTH}/{DAY}/|{MONTH}-{DAY}-){YEAR}(?![\d/-]|\.\d)"
#: A further digit of a phone number, unless the groups of a card number begin there.
DIGIT = r"(?:(?![ -]\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4}))[ .-]?\d)"
#: Country codes with numbers of one length come first, so that a number standing behind is not taken for a part.
INTERNATIONAL = (rf"(?<![\d+])\+(?:(?:3[134]|4[18]|351)(?: ?\(0\))?{DIGIT}{{9}}|(?:[17]|44)(?: ?\(0\))?{DIGIT}{{10}}|4[57]{DIGIT}{{8}}"
                 r"|(?:2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
                 rf"(?: ?\(\d{{1,5}}\){DIGIT}{{5,10}}| ?\d{{2,5}}/{DIGIT}{{5,9}}|{DIGIT}{{7,11}}))(?!\d|[/:,]\d)")
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
OTHER = rf"(?:{IPV4}|{DATE}|{DAY_FIRST}|{MONTH_FIRST}|{PHONE}|{INTERNATIONAL}|{SOCIAL})"
#: Groups of digits, 13 or more in all, up to where another format begins. Card numbers are searched among them.
CARD = rf"(?<![\d-])(?=\d(?:[ -]?\d){{12}})\d++(?!-(?!\d))(?:(?![ -]{OTHER})[ -]\d++(?!-(?!\d)))*+"
#: One unbroken number, or the groups printed on cards after a first digit that issuers use.
USUAL_CARD = (r"\A[ -]?(?:\d{13,19}|(?=[3-6]|2[2-7])"
              r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}))\z")
NUMBER = rf"(?=[\d+(])(?:{OTHER}|{CARD})"

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31: 73,049 = 17 * 4,297.
DATE_PARTS = (17, 4_297)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _secret_number(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A keyed 60-bit number for one half in one round."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(value: Column, parts: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below the product of ``parts``: an alternating Feistel network."""
    high, low = parts

    def turn(halves: Column, n: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(n % 2 == 0, F.struct(F.pmod(a + F.pmod(_secret_number(key, kind, n, b), high), high).alias("a"), b.alias("b"))) \
            .otherwise(F.struct(a.alias("a"), F.pmod(b + F.pmod(_secret_number(key, kind, n, a), low), low).alias("b")))

    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: halves["a"] * low + halves["b"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _with_digits(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order and everything else in place."""
    def filled(digits: Column) -> Column:
        def character(i: Column) -> Column:
            here = F.substr(found, i, F.lit(1))
            nth = F.length(_digits(F.substr(found, F.lit(1), i)))
            return F.when(here.rlike(r"\d"), F.substr(digits, nth, F.lit(1))).otherwise(here)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), character), "")

    return let(digits, filled)


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a digit string; a valid number's is divisible by 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (up to 18), by halves of its length."""
    size = F.length(digits)
    low = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    high = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), (high, low), key, kind).cast("string"), size, "0")


def _card(found: Column, key: str) -> Column:
    """Another card number with a right check digit; digits that fail the check are no card and stay."""
    def other(digits: Column) -> Column:
        return let(_permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card"), checked)

    def checked(body: Column) -> Column:
        return _with_digits(found, F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))

    return let(_digits(found), lambda digits: F.when(luhn_sum(digits) % 10 == 0, other(digits)).otherwise(found))


def _cards(found: Column, key: str) -> Column:
    """``found`` with other card numbers in place of those among its groups of digits.

    A card number may stand beside an expiry date, a security code or any other number. Groups as
    printed on cards are looked for first; without any, the longest start of ``found`` may be a card.
    """
    def search(groups: Column) -> Column:
        def part(start: Column, n: Column) -> Column:
            return F.array_join(F.slice(groups, start, n), "")

        def groups_of_card(i: Column) -> Column:
            return F.get(F.filter(F.array(*map(F.lit, (1, 3, 4, 5))), lambda n: let(
                part(i, n), lambda t: F.when(t.rlike(USUAL_CARD), luhn_sum(_digits(t)) % 10 == 0).otherwise(False))), F.lit(0))

        def choose(cards: Column, card: Column) -> Column:
            after = F.coalesce(F.get(cards, F.size(cards) - 1)["next"], F.lit(1))
            return F.when(card["start"] >= after, F.concat(cards, F.array(card))).otherwise(cards)

        def rebuilt(cards: Column) -> Column:
            def piece(k: Column) -> Column:
                before, card = F.coalesce(F.get(cards, k - 1)["next"], F.lit(1)), F.get(cards, k)
                gap = part(before, F.coalesce(card["start"], F.size(groups) + 1) - before)
                return F.when(card.isNull(), gap).otherwise(F.concat(gap, _card(part(card["start"], card["next"] - card["start"]), key)))

            return F.array_join(F.transform(F.sequence(F.lit(0), F.size(cards)), piece), "")

        # Every place where a card may begin is found first; of those that overlap, the first counts.
        found_at = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda i: F.struct(i.alias("start"), (i + groups_of_card(i)).alias("next")))
        none = F.array().cast("array<struct<start:int,next:int>>")
        return F.aggregate(F.filter(found_at, lambda c: c["next"].isNotNull()), none, choose, rebuilt)

    def whole(start: Column) -> Column:
        return F.when(start == "", found).otherwise(F.concat(_card(start, key), F.substr(found, F.length(start) + 1)))

    usual = let(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)), search)
    return let(usual, lambda text: F.when(text != found, text).otherwise(
        let(F.regexp_extract(found, r"\A\d(?:[ -]?\d){12,18}(?!\d)", 0), whole)))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    half = F.lit(1 << 16).cast("long")
    return let(permuted(value, (half, half), key, "ipv4"), lambda other: F.concat_ws(
        ".", *[F.pmod(F.shiftright(other, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]))


def _phone(found: Column, key: str) -> Column:
    """Another number of the same country and area: the last seven digits are permuted, however the number is written."""
    digits = _digits(found)
    start = F.length(digits) - 7
    return _with_digits(found, F.concat(F.substr(digits, F.lit(1), start), _permuted_digits(F.substr(digits, start + 1), key, "phone")))


def _other_day(day: Column, key: str) -> Column:
    """Another day from 1900 to 2099."""
    first = F.lit("1900-01-01").cast("date")
    other = permuted(F.datediff(day, first).cast("long"), tuple(F.lit(n).cast("long") for n in DATE_PARTS), key, "date")
    return F.date_add(first, other.cast("int"))


def _date(found: Column, key: str) -> Column:
    """Another day; what is no day of the calendar stays."""
    return F.coalesce(F.date_format(_other_day(F.try_to_date(found, "yyyy-MM-dd"), key), "yyyy-MM-dd"), found)


def _date_by(short: str, long: str) -> Callable[[Column, str], Column]:
    """Pseudonyms for dates in the order of ``short``; ``long`` is the same with leading zeros."""
    def date(found: Column, key: str) -> Column:
        def written(day: Column) -> Column:
            text = F.when(F.length(found) == 10, F.date_format(day, long)).otherwise(F.date_format(day, short))
            return F.coalesce(F.replace(text, F.lit("/"), F.regexp_extract(found, r"\D", 0)), found)

        return let(_other_day(F.try_to_date(F.translate(found, ".-", "//"), short), key), written)

    return date


def _social(found: Column, key: str) -> Column:
    """Another number of the same form. Only numbers that can be issued are counted through, so each has its own pseudonym."""
    def part(start: int, size: int) -> Column:
        return F.substring(found, start, size).cast("long")

    def written(other: Column) -> Column:
        area = F.floor(other / (99 * 9_999)) + 1
        return F.concat_ws("-", F.lpad((area + (area >= 666).cast("int")).cast("string"), 3, "0"),
                           F.lpad((F.pmod(F.floor(other / 9_999), F.lit(99)) + 1).cast("string"), 2, "0"),
                           F.lpad((F.pmod(other, F.lit(9_999)) + 1).cast("string"), 4, "0"))

    # Areas run from 001 to 899 without 666, groups from 01 and serial numbers from 0001.
    area = part(1, 3) - 1 - (part(1, 3) > 666).cast("int")
    value = (area * 99 + part(5, 2) - 1) * 9_999 + part(8, 4) - 1
    return let(permuted(value, (F.lit(898 * 99).cast("long"), F.lit(9_999).cast("long")), key, "social"), written)


def _digest(found: Column, key: str) -> Column:
    """Sixteen letters that depend on the value and the key; no digits, so no later pattern finds a number in them."""
    return F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), found), 256), 1, 16), "0123456789", "ghijklmnop")


def _email(found: Column, key: str) -> Column:
    return F.concat(_digest(F.lower(found), key), F.lit("@example.invalid"))


def _credential(found: Column, key: str) -> Column:
    """A digest of the secret itself, without its name and quotes."""
    secret = F.regexp_replace(found, rf"\A{CREDENTIAL_NAME}[=:]\s*|[\"']", "")
    return F.concat(F.lit("[credential "), _digest(secret, key), F.lit("]"))


def _number(found: Column, key: str) -> Column:
    kinds = {IPV4: _address, DATE: _date, DAY_FIRST: _date_by("d/M/yyyy", "dd/MM/yyyy"), MONTH_FIRST: _date_by("M/d/yyyy", "MM/dd/yyyy"),
             PHONE: _phone, INTERNATIONAL: _phone, SOCIAL: _social}
    choice = F
    for pattern, permute in kinds.items():
        choice = choice.when(found.rlike(rf"\A(?:{pattern})\z"), permute(found, key))
    return choice.otherwise(_cards(found, key))


#: What is replaced, in order: a quick test that rules out most texts, the pattern and the pseudonym of a match.
STEPS = [
    (lambda text: text.contains("@"), EMAIL, _email),
    (lambda text: text.contains("AKIA") | text.contains("ASIA") | text.contains("=") | text.contains(":"), CREDENTIAL, _credential),
    (lambda text: text.rlike("[0-9]"), NUMBER, _number),
]


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms for personal data in ``text``.

    A text without any stays as it is, and so do null texts and all other columns.
    """
    for test, pattern, pseudonym in STEPS:
        between = F.split(text, pattern, -1)
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        joined = F.array_join(F.zip_with(
            between, found, lambda gap, match: F.when(match.isNull(), gap).otherwise(F.concat(gap, pseudonym(match, key)))), "")
        docs = docs.withColumn(text, F.when(test(F.col(text)), joined).otherwise(F.col(text)))
    return docs
