"""Replace personal data in texts by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network within its own format: a card number becomes another one of the same
issuer digit and with a right check digit, a date another date. Equal values get equal pseudonyms in all documents,
different values different ones, and nobody without the key can tell which value stood there.
"""

from __future__ import annotations

import secrets

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

ROUNDS = 8
KEY_SETTING = "spark.tessera.pseudonyms.key"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-])"
#: North American numbers; without separators they need an area code that can be given out.
_NATIONAL = r"(?:\+?1[ .-]?)?(?:(?:\(\d{3}\) ?|\d{3}[ .-])[2-9]\d\d[ .-]\d{4}|[2-9]\d\d[2-9]\d{6})"
#: A plus sign and a country code, perhaps with the zero that is dialled only within the country.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?: ?\(0\))?"
PHONE = rf"(?<![\w.+-])(?:{_NATIONAL}|{COUNTRY}[ .-]?\d{{7,14}}(?!\w)|{COUNTRY}(?:[ .()/-]{{0,2}}(?!{DATE}|{ADDRESS})\d){{7,14}})(?![\w-])"
NUMBER = r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])"
#: A run of digit groups with at least 13 digits, up to where another format begins; a card may be any part of it.
_GROUP = r"\d++(?!\w|-(?!\d))"
CARD = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{'|'.join((EMAIL, DATE, NUMBER, PHONE, ADDRESS))}){_GROUP})*+"
#: How a card is written beside other numbers. Four groups that begin with a year are a list of years.
CARD_LAYOUTS = (r"\d{13,19}", r"(?!1[5-9]|20)\d{4}(?:[ -]\d{4}){3}", r"3\d{3}[ -]\d{6}[ -]\d{4,5}", r"(?!1[5-9]|20)\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}")
#: All formats but e-mail addresses begin with a digit, a plus or a bracket.
ANY = rf"{EMAIL}|(?=[\d(+])(?:{'|'.join((DATE, NUMBER, PHONE, CARD, ADDRESS))})"
#: What every text with such a value holds: an @ before a host, digits around a separator, a plus before a digit, or 10 digits.
SIGN = r"@[A-Za-z0-9-]|\+\d|\d(?:[-/. ]\d|\d{9})"

#: The Gregorian calendar repeats after 146,097 = 189 * 773 days; these are the ones from this day on.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hashed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permuted(key: str, left: Column, right: Column, lefts: Column | int, rights: Column | int) -> Column:
    """A permutation of the pairs below ``lefts`` and ``rights``: in turns, each half moves by a hash of the other."""
    lefts, rights = (x if isinstance(x, Column) else F.lit(x) for x in (lefts, rights))

    def turned(pair: Column, turn: Column) -> Column:
        by = lambda half: F.conv(F.substring(_hashed(key, turn, lefts, rights, half), 1, 14), 16, 10).cast("long")
        odd = turn % 2 == 1
        left = F.when(odd, (pair["left"] + by(pair["right"])) % lefts).otherwise(pair["left"])
        return F.struct(left.alias("left"), F.when(odd, pair["right"]).otherwise((pair["right"] + by(pair["left"])) % rights).alias("right"))

    begin = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turned)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _power(size: Column) -> Column:
    """How many numbers have so many digits."""
    return F.rpad(F.lit("1"), size + 1, "0").cast("long")


def _padded(number: Column, size: Column | int) -> Column:
    return F.lpad(number.cast("string"), size, "0")


def _relaid(text: Column, digits: Column) -> Column:
    """The text with its digits replaced in turn."""

    def put(so_far: Column, sign: Column) -> Column:
        is_digit = sign.rlike("[0-9]")
        said = F.concat(so_far["said"], F.when(is_digit, F.substr(digits, so_far["next"], F.lit(1))).otherwise(sign))
        return F.struct(said.alias("said"), (so_far["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("said"), F.lit(1).alias("next")), put)["said"]


def _relaid_once(text: Column, digits: Column) -> Column:
    return _once(digits, lambda known: _relaid(text, known))


def _check_sum(digits: Column) -> Column:
    """Luhn's sum of a number whose last digit is the check digit."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def card_pseudonym(text: Column, key: str) -> Column:
    """The run of digits with other card numbers of the same first digit and length for those with a right check digit.

    A security code, an expiry date or another number may stand beside a card, so its usual layouts count before the whole run.
    """
    def other(card: Column, digits: Column) -> Column:
        inner = F.length(digits) - 2
        half = F.floor(inner / 2).cast("int")
        moved = permuted(f"{key}|card", F.substr(digits, F.lit(2), half), F.substr(digits, half + 2, inner - half), _power(half), _power(inner - half))
        body = _once(moved, lambda m: F.concat(F.substring(digits, 1, 1), _padded(m["left"], half), _padded(m["right"], inner - half), F.lit("0")))
        checked = _once(body, lambda b: F.concat(F.substr(b, F.lit(1), F.length(b) - 1), ((10 - _check_sum(b) % 10) % 10).cast("string")))
        return _relaid_once(card, checked)

    def right(card: Column) -> Column:
        return _once(_digits(card), lambda digits: F.when(F.length(digits).between(13, 19), _check_sum(digits) % 10 == 0).otherwise(False))

    inside = [F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({layout})(?!\d))"), F.lit(1)) for layout in CARD_LAYOUTS]
    cards = F.filter(F.array_distinct(F.concat(*inside, F.array(text))), right)
    return F.aggregate(cards, text, lambda said, card: F.when(F.contains(said, card), F.replace(said, card, _once(_digits(card), lambda digits: other(card, digits)))).otherwise(said))


def phone_pseudonym(text: Column, key: str) -> Column:
    """Another number laid out by the North American plan, or as many other digits for other countries; a country code stays."""
    digits = _digits(text)
    own = F.right(digits, F.lit(10))
    part = lambda first, size: F.substring(own, first, size).cast("long")
    moved = permuted(f"{key}|phone", part(1, 3) * 800 + part(4, 3) - 200, part(7, 4), 800_000, 10_000)
    country = F.substr(digits, F.lit(1), F.length(digits) - 10)
    split = lambda m: F.concat(country, _padded(F.floor(m["left"] / 800), 3), (m["left"] % 800 + 200).cast("string"), _padded(m["right"], 4))
    national = _relaid_once(text, _once(moved, split))
    prefix = F.regexp_extract(text, f"^{COUNTRY}", 0)
    def other(rest: Column) -> Column:
        own = _digits(rest)
        half = F.floor(F.length(own) / 2).cast("int")
        after = F.length(own) - half
        moved = permuted(f"{key}|phone abroad", F.substr(own, F.lit(1), half), F.substr(own, half + 1, after), _power(half), _power(after))
        return _relaid_once(rest, _once(moved, lambda m: F.concat(_padded(m["left"], half), _padded(m["right"], after))))

    abroad = F.concat(prefix, _once(F.substr(text, F.length(prefix) + 1), other))
    return F.when(text.rlike(f"^{_NATIONAL}$"), national).otherwise(abroad)


def address_pseudonym(text: Column, key: str) -> Column:
    """Another IPv4 address, if no part is above 255."""
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    moved = permuted(f"{key}|address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65_536, 65_536)
    split = lambda m: [f(m[side]).cast("string") for side in ("left", "right") for f in (lambda x: F.floor(x / 256), lambda x: x % 256)]
    return F.when(F.forall(parts, lambda p: p < 256), _once(moved, lambda m: F.concat_ws(".", *split(m))))


def number_pseudonym(text: Column, key: str) -> Column:
    """Another social security number, if it is one that can be given out: area 001-665 or 667-899, no part all zeros."""
    digits = _digits(text)
    area, group, serial = (F.substring(digits, a, n).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    moved = permuted(f"{key}|number", (area - 1 - (area > 666).cast("int")) * 99 + group - 1, serial - 1, 898 * 99, 9_999)

    def written(m: Column) -> Column:
        place = F.floor(m["left"] / 99)
        return F.concat_ws("-", _padded(place + 1 + (place >= 665).cast("int"), 3), _padded(m["left"] % 99 + 1, 2), _padded(m["right"] + 1, 4))

    return F.when(valid, _once(moved, written))


def date_pseudonym(text: Column, key: str) -> Column:
    """Another date of the years 1800 to 2199 in the same notation, if it is one.

    ``MM/DD/YYYY`` has the month first unless it can only be the day; ``DD.MM.YYYY`` has the day first.
    """
    parts = F.split(text, r"[-/.]")
    forms = ((text.contains("-"), "yyyy-MM-dd", (0, 1, 2)), (text.contains("."), "dd.MM.yyyy", (2, 1, 0)), (parts[0].cast("int") > 12, "dd/MM/yyyy", (2, 1, 0)), (F.lit(True), "MM/dd/yyyy", (2, 0, 1)))
    out = F.lit(None).cast("string")
    for fits, form, (year, month, day) in reversed(forms):
        date = F.try_to_date(F.concat_ws("-", F.lpad(parts[year], 4, "0"), F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")), "yyyy-MM-dd")
        place = F.datediff(date, F.to_date(F.lit(FIRST_DAY)))
        moved = permuted(f"{key}|date", F.floor(place / DAYS[1]), place % DAYS[1], *DAYS)
        new = F.date_add(F.to_date(F.lit(FIRST_DAY)), _once(moved, lambda m: m["left"] * DAYS[1] + m["right"]).cast("int"))
        known = (place >= 0) & (place < DAYS[0] * DAYS[1])
        out = F.when(fits, F.when(known, F.date_format(new, form))).otherwise(out)
    return out


def _shifted(key: str, text: Column, other: Column, turn: Column) -> Column:
    """Each letter and digit moved within its kind by a hash of the other half; other signs stay."""

    def move(by: Column, sign: Column, at: Column) -> Column:
        step = F.conv(F.substr(by, at % 60 + 1, F.lit(4)), 16, 10).cast("int")
        out = sign
        for kind in (LOWER, UPPER, DIGITS):
            place = F.instr(F.lit(kind), sign)
            out = F.when(place > 0, F.substr(F.lit(kind), (place - 1 + step) % len(kind) + 1, F.lit(1))).otherwise(out)
        return out

    moved = lambda by: F.array_join(F.transform(F.split(text, ""), lambda sign, at: move(by, sign, at)), "")
    return F.when(F.length(text) > 0, _once(_hashed(key, turn, F.length(text), other), moved)).otherwise(text)


def email_pseudonym(text: Column, key: str) -> Column:
    """Another address at the same host, with letters and digits in the same places."""
    name = F.substring_index(text, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    begin = F.struct(F.substr(name, F.lit(1), half).alias("left"), F.substr(name, half + 1).alias("right"))

    def turned(pair: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        moved = _shifted(f"{key}|email", F.when(odd, pair["left"]).otherwise(pair["right"]), F.when(odd, pair["right"]).otherwise(pair["left"]), turn)
        return F.struct(F.when(odd, moved).otherwise(pair["left"]).alias("left"), F.when(odd, pair["right"]).otherwise(moved).alias("right"))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turned, lambda pair: F.concat(pair["left"], pair["right"]))
    return F.concat(moved, F.lit("@"), F.substring_index(text, "@", -1))


KINDS = ((EMAIL, email_pseudonym), (DATE, date_pseudonym), (NUMBER, number_pseudonym), (PHONE, phone_pseudonym), (CARD, card_pseudonym), (ADDRESS, address_pseudonym))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that its format's rules don't allow stays."""
    fits = reduce(lambda out, kind: F.when(text.rlike(f"^(?:{kind[0]})$"), kind[1](text, key)).otherwise(out), reversed(KINDS), F.lit(None).cast("string"))
    return F.coalesce(fits, text)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``text`` rewritten by a secret ``key``: e-mail addresses, dates, social security, phone and card numbers and IPv4 addresses.

    Null and empty texts stay, as do all other columns and repeated rows. Numbers that fail their check stay.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.concat(F.transform(found, lambda value: pseudonym(value, key)), F.array(F.lit("")))
    rewritten = F.array_join(F.zip_with(F.split(text, ANY, -1), new, lambda gap, value: F.concat(gap, value)), "")
    # the sign is found much faster than the formats themselves
    return docs.withColumn("text", F.when(text.rlike(SIGN) & text.rlike(ANY), rewritten).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The secret key that the session names; without one, a random key that nobody can use again."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data; the key comes from the session."""
    return pseudonymised(read_table(spark, folder, "documents"), session_key(spark))
