"""Format-preserving pseudonyms for personal data, as plain column expressions.

Card numbers, phone numbers, national ids, network addresses, dates, the names in mail
addresses and long hexadecimal secrets are replaced by others of the same format. Numbers
are taken only if they are valid (a card's check digit, an address's range, a real date).
Cards are looked for first, by their check digit, so that numbers next to them don't hide them.
A keyed Feistel network permutes each format onto itself, so equal values get equal
pseudonyms in every document, however they are spaced, and different values stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import free_name

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALONE, _ENDS = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
#: Marks that :func:`_mark_cards` puts before a card in one of the usual groupings, or in any other.
_USUAL, _OTHER = "\x00", "\x01"
_GROUPED = r"(?:\d{13,19}|\d{4}(?:[ -]\x00?\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _ENDS
_ANY_GROUPS = r"\d(?:[ -]?\d){12,18}" + _ENDS
#: Where a card may start: its usual grouping is group 1. Group 2 is all digits there, if no others are near.
CARD = (r"(?<![A-Za-z0-9+])(?=\d(?:[ -]?\d){12})(?![A-Za-z0-9._%+-]*+@)(?=(" + _GROUPED + r")?+)"
        r"(?=((?<!\d[ -])" + _ANY_GROUPS + r"(?![ -]\d))?+)")
_NATIONAL_ID = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + _ENDS
_LOCAL_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})" + _ENDS
#: Values that may follow a phone number and are no part of it.
_NEXT = (r"[ .-](?:\d{4}[-/]\d\d[-/]\d\d|\d\d/\d\d/\d{4}|[0-3]\d\.[01]\d\.[12]\d{3}|"
         + _OCTET + r"(?:\." + _OCTET + r"){3}|" + _NATIONAL_ID + "|" + _LOCAL_PHONE + ")")
#: One pattern for each kind. A value is of the first kind that fits.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,9}\.[A-Za-z]{2,24}",
    "secret": _ALONE + r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})" + _ENDS,
    "address": _ALONE + r"(?<!\d\.)" + _OCTET + r"(?:\." + _OCTET + r"){3}" + _ENDS + r"(?!\.\d)",
    "date": _ALONE + r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})" + _ENDS,
    # country code 1 has ten digits after it, others at most 15 with the code
    "phone": r"(?<![A-Za-z0-9+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}" + _ENDS +
             r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:(?!" + _NEXT + r")[ .-]?\d{2,4}){1,4}" + _ENDS +
             r"(?<=\+" + r"[ .()-]{0,2}\d" * 8 + r"(?:[ .()-]{0,2}\d)?" * 7 + ")|" + _LOCAL_PHONE + ")",
    "card": f"(?:{_USUAL}{_GROUPED}|{_OTHER}{_ANY_GROUPS})",
    "national id": _ALONE + _NATIONAL_ID,
}
#: Each starts a run of letters and digits, with a digit or @ soon after; that is checked first.
ANY = r"(?<![A-Za-z0-9])(?=\S{0,64}?[0-9@])(?:" + "|".join(PATTERNS.values()) + ")"

#: With slashes the day comes first, unless only the other order can be read.
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d\d\.": "dd.MM.yyyy",
                r"^\d\d/(?:0\d|1[0-2])/": "dd/MM/yyyy", r"^\d\d/(?:1[3-9]|[23]\d)/": "MM/dd/yyyy"}
#: Dates are permuted among the 261 x 280 days from this one on, until 2100-01-31.
FIRST_DAY, DAYS = "1900-01-01", (261, 280)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, 2 * F.pmod(i, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")


def permute_text(value: Column, key: str, letters: int = 26) -> Column:
    """Permute a string among those with digits and letters in the same places.

    The halves take turns: each character of one is moved on within its class, by an amount
    that a keyed hash of the other half gives. ``letters`` is the number of letters in use,
    26 or 6 for hexadecimal digits. Other characters stay.
    """
    def moved(half: Column, digest: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            code, by = F.ascii(c), _byte(digest, i)
            result = c
            for first, last, size in ((48, 57, 10), (65, 90, letters), (97, 122, letters)):
                result = F.when(code.between(first, last),
                                F.char(F.pmod(code - first + by, F.lit(size)) + first)).otherwise(result)
            return result
        return F.array_join(F.transform(F.split(half, ""), move), "")

    def step(s: Column, turn: Column) -> Column:
        changed = _once(_digest(key, turn, s["b"]), lambda digest: moved(s["a"], digest))
        return F.struct(s["b"].alias("a"), changed.alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                     F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step,
                       lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, key: str, sizes: tuple[int, int]) -> Column:
    """Permute the integers from 0 to ``sizes[0] * sizes[1] - 1``."""
    def amount(turn: Column, half: Column) -> Column:
        return F.conv(F.substring(_digest(key, turn, half), 1, 12), 16, 10).cast("long")

    start = F.struct(F.floor(value / sizes[1]).cast("long").alias("a"),
                     F.pmod(value, F.lit(sizes[1])).cast("long").alias("b"))

    def step(s: Column, turn: Column) -> Column:
        return _once(F.pmod(s["a"] + amount(turn, s["b"]), F.lit(sizes[0])), lambda a: F.struct(
            a.alias("a"), F.pmod(s["b"] + amount(-turn, a), F.lit(sizes[1])).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step,
                       lambda s: s["a"] * sizes[1] + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, its other characters kept."""
    return _once(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        F.ascii(c).between(48, 57),
        F.substring(new, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), ""))


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return (F.length(digits) >= 13) & F.call_function("luhn_check", digits)


def _mark_cards(text: Column) -> Column:
    """``text`` with a mark before each valid card number."""
    # the blank keeps a card at the very beginning apart from what is before it
    padded = F.concat(F.lit(" "), text)
    usual, other = (F.regexp_extract_all(padded, F.lit(CARD), F.lit(group)) for group in (1, 2))
    marks = F.zip_with(usual, other, lambda card, digits: F.when(_valid_card(card), _USUAL).when(
        _valid_card(digits) & ~digits.rlike("[ -]" + _GROUPED), _OTHER).otherwise(""))
    parts = F.zip_with(F.concat(F.array(F.lit("")), marks), F.split(padded, CARD, -1),
                       lambda mark, part: F.concat(mark, part))
    return F.when(text.rlike(CARD), F.substring(F.array_join(parts, ""), F.lit(2), F.length(text) * 2 + 1)).otherwise(text)


def _card(value: Column, key: str) -> Column:
    """The marks before a valid number go."""
    digits = _digits(value)

    def completed(body: Column) -> Column:
        numbers = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(body, last.cast("string")))
        return F.filter(numbers, lambda number: F.call_function("luhn_check", number))[0]

    changed = _once(permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key), completed)
    return F.when(_valid_card(value), _refill(F.translate(value, _USUAL + _OTHER, ""), changed)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The last nine digits are permuted, so a number keeps its pseudonym with or without country code."""
    digits = _digits(value)
    kept = F.greatest(F.length(digits) - 9, F.lit(0))
    changed = F.concat(F.substring(digits, F.lit(1), kept), permute_text(F.substring(digits, kept + 1, F.lit(9)), key))
    return F.when(F.length(digits).between(8, 15), _refill(value, changed)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.cast("long"))
    return _once(permute_number(number, key, (1 << 16, 1 << 16)), lambda changed: F.concat_ws(
        ".", *[F.pmod(F.shiftright(changed, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]))


def _date(value: Column, key: str) -> Column:
    """Dates with the month first are permuted again until they, too, can be read in that order only."""
    def permuted(day: Column) -> Column:
        return permute_number(day, key, DAYS)

    def date_of(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    result = value
    for start, fmt in DATE_FORMATS.items():
        day = F.datediff(F.call_function("try_to_date", value, F.lit(fmt)), F.lit(FIRST_DAY).cast("date"))
        changed = date_of(permuted(day) if fmt != "MM/dd/yyyy" else F.aggregate(
            F.sequence(F.lit(1), F.lit(99)), permuted(day),
            lambda n, _: F.when(F.dayofmonth(date_of(n)) > 12, n).otherwise(permuted(n))))
        result = F.when(value.rlike(start), F.when(
            day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(changed, fmt)).otherwise(value)).otherwise(result)
    return result


def _mail(value: Column, key: str) -> Column:
    """The name is changed, upper and lower case alike; the domain stays."""
    return F.concat(permute_text(F.lower(F.substring_index(value, "@", 1)), key), F.lit("@"),
                    F.substring_index(value, "@", -1))


_CHANGES = {"mail": _mail, "secret": lambda v, key: permute_text(v, key, letters=6), "address": _address,
            "date": _date, "phone": _phone, "card": _card,
            "national id": lambda v, key: _refill(v, permute_text(_digits(v), key))}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`ANY` found; an invalid number stays as it is."""
    result = value
    for kind, pattern in reversed(PATTERNS.items()):
        result = F.when(value.rlike(f"^(?:{pattern})$"), _CHANGES[kind](value, f"{key}/{kind}")).otherwise(result)
    return result


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; every row and its length stay.

    ``key`` is the secret that the pseudonyms depend on. ``count_col`` names a column to add
    with the number of values replaced. Null texts stay null, with a count of zero.
    """
    marked = free_name(docs, "marked")
    docs = docs.withColumn(marked, _mark_cards(F.col(text_col)))
    text = F.col(marked)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = F.transform(found, lambda value: pseudonym(value, key))
    joined = F.array_join(F.flatten(F.zip_with(
        F.split(text, ANY, -1), changed, lambda kept, new: F.array(kept, F.coalesce(new, F.lit(""))))), "")
    has_some = text.rlike("[0-9@]") & text.rlike(ANY)
    columns = {text_col: F.when(has_some, joined).otherwise(F.col(text_col))}
    if count_col:
        differ = F.size(F.filter(F.arrays_zip(found.alias("old"), changed.alias("new")),
                                 lambda pair: pair["old"] != pair["new"]))
        columns[count_col] = F.when(has_some, differ).otherwise(0)
    return docs.withColumns(columns).drop(marked)
