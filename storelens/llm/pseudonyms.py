"""Personal data replaced by pseudonyms of the same format.

Numbers and dates that pass their validity check (check digits of cards and
accounts, address octets, real calendar dates) go through a keyed Feistel network over exactly
the values of their format. The network is a permutation, so different values
stay different, and the same value gets the same pseudonym in every document:
records stay linked, and only the key can undo it. Mail and version 6 network
addresses become made-up ones named by a keyed digest of the whole value, and
the characters of access secrets are replaced by keyed ones of the same kind.

Everything runs in built-in string and array functions inside one projection:
no shuffle, and texts without a digit or an @ are passed through untouched.

Defined results: a null text stays null with no replacements; repeated rows get
equal results; an empty table stays empty; a match that fails its check (a
date such as 2023-02-30, an address such as 300.1.1.1) is left as it is; a card
number is also found between other numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import free_name

ROUNDS = 8

# Names that a secret is assigned to.
SECRET_NAMES = "api[_-]?key|access[_-]?key|secret|password|passwd|pwd|auth[_-]?token|token"
# Numbers of another kind that end a list of numbers.
_OTHER_NUMBERS = r"\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4}|\d{3}-\d\d-\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])|\d{1,3}(?:\.\d{1,3}){3}"
_HEX = "[0-9a-fA-F]{1,4}"
_DIGITS = r"\d++(?!\w|-(?!\d))"

# One pattern per kind, tried from left to right at each place of the text.
PATTERNS = {
    "secret": r"AKIA[0-9A-Z]{16}|(?<!\w)gh[pousr]_[A-Za-z0-9]{20,}+|(?<![\w-])(?:sk|xox[abprs])-[A-Za-z0-9-]{20,}+"
    # A value after a name and an equals sign, or with a digit after a colon.
    rf"|(?<=[=:][ \"']{{0,3}})(?<![^\s=:\"'])(?:(?<=(?i:{SECRET_NAMES})[\"']?\s{{0,2}}=\s{{0,2}}[\"']?)|(?<=(?i:{SECRET_NAMES})[\"']?\s{{0,2}}:\s{{0,2}}[\"']?)(?=[^\s\"']*\d))[^\s\"'=]{{8,}}+",
    "email": r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "account": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "host": rf"(?<![\w:.])[23fF][0-9a-fA-F]{{3}}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])",
    "date": r"(?<![\d./-])(?:(?:1[7-9]|20)\d\d-\d\d-\d\d|\d\d[/.]\d\d[/.](?:1[7-9]|20)\d\d)(?![\d/-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # With the numbers next to it, however many, up to one that is of another kind.
    "card": rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_DIGITS}(?:[ -](?!{_OTHER_NUMBERS}){_DIGITS})*+",
}
ANY = "|".join(PATTERNS.values())
# How card numbers are grouped when other numbers stand next to them.
PRINTED_CARD = r"^[ -]?(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5})$"

# The days from 1700-01-01 to 2099-12-31: one full cycle of the calendar, and
# 189 x 773 of them.
FIRST_DAY = "1700-01-01"
DAY_HALVES = (189, 773)


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number of `parts`."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: tuple[Column, Column], sizes: tuple[Column, Column], key: str, tweak: Column) -> Column:
    """Feistel network over pairs (a, b) with 0 <= a < sizes[0] and
    0 <= b < sizes[1]: a keyed permutation of those pairs, as a struct.

    Rounds change the two sides in turn by adding a keyed number of the other
    side, which each round can take back.
    """

    def turn(pair: Column, step: Column) -> Column:
        a, b = pair["a"], pair["b"]
        left = F.pmod(a + F.pmod(_keyed(key, tweak, step, b), sizes[0]), sizes[0])
        right = F.pmod(b + F.pmod(_keyed(key, tweak, step, a), sizes[1]), sizes[1])
        even = step % 2 == 0
        return F.struct(F.when(even, left).otherwise(a).alias("a"), F.when(even, b).otherwise(right).alias("b"))

    start = F.struct(value[0].cast("long").alias("a"), value[1].cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the digit strings of each length from 2 to 36."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    a, b = F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1).cast("long")
    out = permute((a, b), (size(half), size(n - half)), key, F.concat(F.lit(kind), n.cast("string")))
    return F.concat(F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), n - half, "0"))


def fill_digits(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced, in order, by `digits`."""
    # The digits before a place are those left when all else is removed.
    chars = F.split(shape, "")
    used = lambda i: F.length(F.regexp_replace(F.substr(shape, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike(r"^\d$"), F.substr(digits, used(i), F.lit(1))).otherwise(c)), "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def check_digit(payload: Column) -> Column:
    """The digit that makes `payload` pass the card number check."""
    tens = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(payload, d.cast("string")))
    return F.substr(F.filter(tens, _luhn)[0], F.length(payload) + 1)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & _luhn(digits)


def _renamed_card(card: Column, key: str) -> Column:
    digits = F.regexp_replace(card, r"\D", "")
    payload = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return fill_digits(card, F.concat(payload, check_digit(payload)))


def _cards_among(groups: Column, key: str) -> Column:
    """The text of `groups`, numbers with the sign before them, with the card
    numbers among them replaced. Of overlapping ones the first counts."""

    def card_from(i: Column) -> Column:
        ends = F.sequence(F.least(F.size(groups), i + 5), i + 1, F.lit(-1))
        runs = F.transform(ends, lambda end: F.struct(i.alias("start"), end.alias("end"), F.array_join(F.slice(groups, i + 1, end - i), "").alias("text")))
        return F.get(F.filter(runs, lambda r: r["text"].rlike(PRINTED_CARD) & _is_card(F.regexp_replace(r["text"], r"\D", ""))), F.lit(0))

    found = F.filter(F.transform(F.sequence(F.lit(0), F.size(groups) - 1), card_from), lambda c: c.isNotNull())
    kind = "array<struct<start:int,end:int,text:string>>"
    end_of = lambda cards, i: F.coalesce(F.get(cards, i)["end"], F.lit(0))
    add = lambda kept, c: F.when(c["start"] >= end_of(kept, F.size(kept) - 1), F.concat(kept, F.array(c))).otherwise(kept).cast(kind)
    between = lambda start, end: F.array_join(F.slice(groups, start + 1, end - start), "")

    def joined(cards: Column) -> Column:
        parts = F.transform(cards, lambda c, i: F.concat(between(end_of(cards, i - 1), c["start"]), _renamed_card(c["text"], key)))
        return F.concat(F.array_join(parts, ""), between(end_of(cards, F.size(cards) - 1), F.size(groups)))

    return _let(F.aggregate(found, F.array().cast(kind), add), joined)


def _card(match: Column, key: str) -> Column:
    apart = _let(F.regexp_extract_all(match, F.lit(r"[ -]?\d+"), F.lit(0)), lambda groups: _cards_among(groups, key))
    return F.when(_is_card(F.regexp_replace(match, r"\D", "")), _renamed_card(match, key)).otherwise(apart)


def _remainder(text: Column) -> Column:
    """`text` modulo 97, with A to Z read as 10 to 35."""
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(text, ""), F.lit(0), lambda sum, c: (sum * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _account(match: Column, key: str) -> Column:
    """An account number (IBAN) with other digits and the check digits they
    need. The country and letters, which name the bank, stay."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    country, rest = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    digits = F.regexp_replace(rest, r"\D", "")
    new = fill_digits(rest, permute_digits(digits, key, "account"))
    check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    shaped = fill_digits(match, F.concat(check, F.regexp_replace(new, r"\D", "")))
    valid = (_remainder(F.concat(rest, F.substr(plain, F.lit(1), F.lit(4)))) == 1) & (F.length(digits) >= 2)
    return F.when(valid, shaped).otherwise(match)


def _host(match: Column, key: str) -> Column:
    """A version 6 network address as one of the range kept for examples."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("host"), F.lower(match)).cast("binary"), 256)
    return F.concat_ws(":", F.lit("2001"), F.lit("db8"), *[F.substring(digest, 1 + 4 * i, 4) for i in range(6)])


def _numbers(kind: str):
    return lambda match, key: fill_digits(match, permute_digits(F.regexp_replace(match, r"\D", ""), key, kind))


def _address(match: Column, key: str) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda o: o.cast("int"))
    pair = (octets[0] * 256 + octets[1], octets[2] * 256 + octets[3])
    out = permute(pair, (F.lit(65536), F.lit(65536)), key, F.lit("address"))
    parts = [F.floor(out["a"] / 256), out["a"] % 256, F.floor(out["b"] / 256), out["b"] % 256]
    valid = F.forall(octets, lambda o: o < 256)
    return F.when(valid, F.concat_ws(".", *[p.cast("string") for p in parts])).otherwise(match)


def _date(match: Column, key: str) -> Column:
    iso, mark = match.rlike(r"^\d{4}"), F.substr(match, F.lit(3), F.lit(1))
    day_first = lambda m: F.concat_ws("-", F.substr(m, F.lit(7)), F.substr(m, F.lit(4), F.lit(2)), F.substr(m, F.lit(1), F.lit(2)))
    month_first = lambda m: F.concat_ws("-", F.substr(m, F.lit(7)), F.substr(m, F.lit(1), F.lit(2)), F.substr(m, F.lit(4), F.lit(2)))
    as_date = lambda text: F.try_to_date(text, "yyyy-MM-dd")
    found = F.when(iso, as_date(match)).otherwise(F.coalesce(as_date(day_first(match)), as_date(month_first(match))))
    swapped = ~iso & as_date(day_first(match)).isNull()
    number = F.datediff(found, F.lit(FIRST_DAY).cast("date"))
    a, b = DAY_HALVES
    out = permute((F.floor(number / b), number % b), (F.lit(a), F.lit(b)), key, F.lit("date"))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), (out["a"] * b + out["b"]).cast("int"))
    text = day.cast("string")
    y, m, d = F.substr(text, F.lit(1), F.lit(4)), F.substr(text, F.lit(6), F.lit(2)), F.substr(text, F.lit(9), F.lit(2))
    parts = F.when(iso, text).when(swapped, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))
    return F.when(found.isNull(), match).otherwise(parts)


def _characters(kind: str):
    """Every letter and digit replaced by a keyed one of its kind. The keyed
    stream depends on the whole value, so equal values agree."""

    def replace(body: Column, key: str) -> Column:
        draw = lambda i, n: F.pmod(_keyed(key, F.lit(kind), body, i), F.lit(n)).cast("int")
        hexadecimal = body.rlike("^[0-9a-f]+$")
        pick = lambda alphabet, i: F.substr(F.lit(alphabet), draw(i, len(alphabet)) + 1, F.lit(1))
        one = lambda c, i: (
            F.when(hexadecimal & c.rlike("[0-9a-f]"), pick("0123456789abcdef", i))
            .when(c.rlike("[0-9]"), pick("0123456789", i))
            .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i))
            .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
            .otherwise(c)
        )
        return F.array_join(F.transform(F.split(body, ""), one), "")

    return replace


def _email(match: Column, key: str) -> Column:
    """An address no one has. Addresses of one domain keep a common one."""
    name = lambda kind, value: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(value)).cast("binary"), 256), 1, 15)
    return F.concat(F.lit("u"), name("email", match), F.lit("@d"), name("domain", F.substring_index(match, "@", -1)), F.lit(".invalid"))


def _secret(match: Column, key: str) -> Column:
    known = match.startswith("AKIA")
    rest = F.when(known, F.substr(match, F.lit(5))).otherwise(match)
    return F.concat(F.when(known, F.lit("AKIA")).otherwise(F.lit("")), _characters("secret")(rest, key))


REPLACE = {
    "secret": _secret,
    "email": _email,
    "account": _account,
    "host": _host,
    "date": _date,
    "address": _address,
    "phone": _numbers("phone"),
    "identity": _numbers("identity"),
    "card": _card,
}


def kind_of(match: Column) -> Column:
    """Which kind of personal data a match is."""
    return (
        F.when(match.contains("@") & match.rlike(rf"^(?:{PATTERNS['email']})$"), "email")
        .when(match.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d([/.])\d\d\1\d{4})$"), "date")
        .when(match.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "address")
        .when(match.rlike(r"^\d{3}-\d{2}-\d{4}$"), "identity")
        .when(match.rlike(r"^(?:\+[\d ().-]+|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})$"), "phone")
        .when(match.rlike(r"^\d(?:[ -]?\d){12,}+$"), "card")
        .when(match.rlike(rf"^(?:{PATTERNS['account']})$"), "account")
        .when(match.rlike(r"^[23fF][0-9a-fA-F]{3}:[0-9a-fA-F:]+$"), "host")
        .otherwise("secret")
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", found: str = "replaced") -> DataFrame:
    """Replace the personal data in column `text` by pseudonyms under `key`, and
    add the array `found` with the kind of each replaced value, in text order.
    """
    tmp = free_name(docs, "_matches")
    whole, matches = F.col(f"`{text}`"), F.col(tmp)
    maybe = whole.rlike(rf"[@\d]|(?i:{SECRET_NAMES})[\"']?\s{{0,2}}=")
    none = F.array().cast("array<struct<old:string,kind:string,new:string>>")
    raw = F.when(maybe, F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    out = docs.withColumn(tmp, F.transform(raw, lambda m: F.struct(m.alias("old"), kind_of(m).alias("kind"))))

    def renamed(m: Column) -> Column:
        new = F.lit(None).cast("string")
        for kind, replace in REPLACE.items():
            new = F.when(m["kind"] == kind, replace(m["old"], key)).otherwise(new)
        return F.struct(m["old"].alias("old"), m["kind"].alias("kind"), new.alias("new"))

    some = F.size(matches) > 0
    out = out.withColumn(tmp, F.when(some, F.transform(matches, renamed)).otherwise(none))
    # The text between the matches, and each match's pseudonym after its gap.
    gaps = F.split(whole, ANY, -1)
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(matches, i)["new"], F.lit("")))), "")
    changed = F.filter(matches, lambda m: m["old"] != m["new"])
    return out.withColumns(
        {found: F.coalesce(F.transform(changed, lambda m: m["kind"]), F.array().cast("array<string>")), text: F.when(some, joined).otherwise(whole)}
    ).drop(tmp)
