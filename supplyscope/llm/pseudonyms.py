"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network turns each value into another one of its format: halves take
turns at shifting each other by a keyed hash. The map is one to one, so equal
values stay linked in all documents and different ones never meet, and nobody
without the key can undo it.

Replaced are, if they are valid:

* card numbers (13 to 19 digits, check digit right; the new one is right too),
* dates from 1800 to 2199 (``2024-02-29``, ``29.02.2024``, ``02/29/2024``; stay such dates),
* social security numbers (assignable area, group and serial number),
* telephone numbers (the country code stays),
* IPv4 addresses,
* e-mail addresses (letters and digits before the @; the domain stays).

Values may stand next to each other or to other digits, with one blank or hyphen
between. Where digits can be read in several ways, the reading that leaves no part of
a value in clear text counts.

Everything is a column expression. Only matches are taken apart, so documents
without any pass through unchanged. Null texts stay null, empty ones empty.
Repeated rows are treated alike. Other columns are kept.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\d)"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
NATIONAL = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ABROAD = r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}"
PHONE = rf"{NATIONAL}|{ABROAD}(?!\d)"
# A stretch of number characters from the first possible value on. It ends before an
# address with @, and shows the letter that a last number runs into.
STRETCH = (rf"(?:(?:(?<=[A-Za-z0-9._%+-])|(?!{EMAIL}))[0-9+()./ -])++(?:(?<=\d)[A-Za-z])?")
ANY = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
       rf"|(?<![A-Za-z0-9.])(?=(?:{ADDRESS}|{DATE}|{SOCIAL}|{CARD}|{PHONE})(?![A-Za-z])){STRETCH}")
# Where a value can start in a stretch, and the most such places in a value and the next one.
START = r"(?<![A-Za-z0-9.])(?=[0-9+(])"
REACH = 32
OTHER = rf"[ -](?:{ADDRESS}|{DATE}|{SOCIAL}|{NATIONAL})"
NEXT = rf"(?:{OTHER}|[ -](?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\d))"
# Card numbers may run on into other digits: usual groups count first, then numbers that
# end where the digits end or another value starts, then those that reach into no other value.
CARDS = [rf"\d{{4}}(?:[ -]\d{{4}}){{3}}(?!{OTHER})[ -]\d{{3}}", r"\d{4}(?:[ -]\d{4}){3}",
         r"\d{4}[ -]\d{6}[ -]\d{5}", r"\d{13,19}",
         *[rf"\d(?:[ -]?\d){{{n - 1}}}(?:(?![ ./-]?\d)|(?={NEXT}))" for n in range(19, 12, -1)],
         *[rf"\d(?:(?!{NEXT})[ -]?\d){{{n - 1}}}" for n in range(19, 12, -1)]]
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
ROUNDS = 4
KEY_SETTING = "spark.supplyscope.pseudonyms.secret"
# Days from 1800 to 2199: 189 * 773. Dates of other years aren't personal.
ERA = (189, 773)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def keyed(key: str, *parts: Column | str | int) -> Column:
    """Keyed digest of some values, in hexadecimal."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p if isinstance(p, Column) else F.lit(p)
                                                 for p in parts], F.lit(key)), 256)


def permute_number(value: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Another number below ``sizes[0] * sizes[1]``; one to one."""
    def amount(step: Column, half: Column, size: int) -> Column:
        digest = F.substring(keyed(key, kind, step, half), 1, 15)
        return F.conv(digest, 16, 10).cast("long") % size

    def turn(s: Column, step: Column) -> Column:
        high = (s["high"] + amount(step, s["low"], sizes[0])) % sizes[0]
        return F.struct(high.alias("high"), s["low"].alias("low"))

    def back(s: Column, step: Column) -> Column:
        low = (s["low"] + amount(-step, s["high"], sizes[1])) % sizes[1]
        return F.struct(s["high"].alias("high"), low.alias("low"))

    value = value.cast("long")
    start = F.struct(F.floor(value / sizes[1]).alias("high"), (value % sizes[1]).alias("low"))
    steps = F.array(*[F.lit(k).cast("long") for k in range(1, 2 * ROUNDS + 1)])
    return F.aggregate(steps, start, lambda s, k: F.when(k % 2 == 1, turn(s, k)).otherwise(back(s, k)),
                       lambda s: s["high"] * sizes[1] + s["low"])


def permute_text(value: Column, key: str, kind: str) -> Column:
    """Another text with digits, lower and upper case letters in the same places; one to one."""
    def shift(half: Column, digest: Column) -> Column:
        def moved(char: Column, place: Column) -> Column:
            by = F.conv(F.substr(digest, place % 30 * 2 + F.lit(1), F.lit(2)), 16, 10).cast("int")
            out = char
            for letters in ALPHABETS:
                at = F.instr(F.lit(letters), char)
                out = F.when((char != "") & (at > 0), F.substr(
                    F.lit(letters), (at - 1 + by) % len(letters) + F.lit(1), F.lit(1))).otherwise(out)
            return out
        return F.array_join(F.transform(F.split(half, ""), moved), "")

    def turn(s: Column, step: Column) -> Column:
        # The halves change places, so each is shifted in every other step.
        return F.struct(s["b"].alias("a"), shift(s["a"], keyed(key, kind, step, s["b"])).alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"),
                     F.substr(value, half + 1, F.length(value)).alias("b"))
    steps = F.array(*[F.lit(k) for k in range(2 * ROUNDS)])
    return F.aggregate(steps, start, turn, lambda s: F.concat(s["a"], s["b"]))


def with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    def put(char: Column, place: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(shape, F.lit(1), place + 1), r"\D", ""))
        return F.when(char.between("0", "9"), F.substr(digits, before, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(shape, ""), put), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; the match itself if it isn't valid."""
    digits = F.regexp_replace(found, r"\D", "")

    def number(first: int, length: int) -> Column:
        return F.substring(digits, first, length).cast("long")

    def padded(value: Column, length: int) -> Column:
        return F.lpad(value.cast("string"), length, "0")

    def checked(card: Column) -> Column:
        digit = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                         lambda d: F.call_function("luhn_check", F.concat(card, d)))[0]
        return with_digits(found, F.concat(card, digit))

    card = let(permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card"), checked)

    # Areas 1 to 899 without 666, groups 1 to 99, serial numbers 1 to 9999.
    area = number(1, 3) - 1 - F.when(number(1, 3) > 666, 1).otherwise(0)

    def dashed(n: Column) -> Column:
        place = F.floor(n / (99 * 9999)) + 1
        return F.concat_ws("-", padded(place + F.when(place >= 666, 1).otherwise(0), 3),
                           padded(F.floor(n / 9999) % 99 + 1, 2), padded(n % 9999 + 1, 4))

    social = let(permute_number((area * 99 + number(4, 2) - 1) * 9999 + number(6, 4) - 1,
                                (898 * 99, 9999), key, "social"), dashed)

    octets = F.split(found, r"\.")
    packed = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    address = let(permute_number(packed, (65536, 65536), key, "address"), lambda n: F.concat_ws(
        ".", *[(F.floor(n / 256 ** k) % 256).cast("string") for k in (3, 2, 1, 0)]))

    out = found
    for shape, pattern in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d\d/", "MM/dd/yyyy")):
        day = F.try_to_timestamp(found, F.lit(pattern)).cast("date")
        since = F.datediff(day, F.lit("1800-01-01").cast("date"))
        moved = F.when(since.between(0, ERA[0] * ERA[1] - 1), permute_number(since, ERA, key, "date"))
        new = F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), moved.cast("int")), pattern)
        out = F.when(found.rlike(rf"^{DATE}$") & found.rlike(shape), F.coalesce(new, found)).otherwise(out)
    name = F.substring_index(found, "@", 1)
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .-])", 0)
    rest = F.substr(found, F.length(code) + 1, F.length(found))
    # From the digits alone, so that a number written in another way stays linked.
    phone = let(permute_text(F.regexp_replace(rest, r"\D", ""), key, "phone"),
                lambda d: with_digits(rest, d))
    return (F.when(found.contains("@"), F.concat(permute_text(name, key, "name"), F.lit("@"),
                                                 F.substring_index(found, "@", -1)))
            .when(found.rlike(rf"^{ADDRESS}$"), address)
            .when(found.rlike(rf"^{DATE}$"), out)
            .when(found.rlike(rf"^{SOCIAL}$"), social)
            .when(F.length(digits).between(13, 19) & F.call_function("luhn_check", digits), card)
            .when(found.rlike(rf"^(?:{PHONE})$"), F.concat(code, phone))
            .otherwise(found))


def first_value(text: Column) -> Column:
    """The value that ``text`` starts with; empty if there is none."""
    def start(pattern: str) -> Column:
        return F.regexp_extract(text, rf"^(?:{pattern})(?![A-Za-z0-9])", 0)

    # A telephone number before another value must not take digits from it.
    plain = start(rf"{ADDRESS}|{DATE}|{SOCIAL}|(?:{NATIONAL}|{ABROAD}?)(?={NEXT})")
    cards = F.filter(F.array(*[start(c) for c in CARDS]),
                     lambda c: F.call_function("luhn_check", F.regexp_replace(c, r"\D", "")))
    card = F.when(text.rlike(rf"^{CARD}"), F.get(cards, F.lit(0)))
    return (F.when(text.contains("@"), text)
            .otherwise(F.coalesce(F.nullif(plain, F.lit("")), card, start(PHONE))))


def replaced(found: Column, key: str) -> Column:
    """A match with all values in it replaced, from left to right."""
    def joined(parts: Column, first: Column, count: Column | int) -> Column:
        return F.array_join(F.slice(parts, first, count), "")

    def scan(parts: Column) -> Column:
        def step(s: Column, k: Column) -> Column:
            def take(value: Column) -> Column:
                count = F.when(value.contains("@"), 1).otherwise(F.size(F.split(value, START)))
                after = F.substr(joined(parts, k, count), F.length(value) + 1)
                piece = F.struct(joined(parts, s["next"], k - s["next"]).alias("before"),
                                 value.alias("value"), after.alias("after"))
                return F.when(value == "", s).otherwise(F.struct(
                    (k + count).alias("next"), F.concat(s["done"], F.array(piece)).alias("done")))
            return F.when(k < s["next"], s).otherwise(let(first_value(joined(parts, k, REACH)), take))

        none = F.array().cast("array<struct<before:string,value:string,after:string>>")
        return F.aggregate(
            F.sequence(F.lit(1), F.size(parts)), F.struct(F.lit(1).alias("next"), none.alias("done")), step,
            lambda s: F.concat(F.array_join(F.transform(s["done"], lambda p: F.concat(
                p["before"], pseudonym(p["value"], key), p["after"])), ""),
                joined(parts, s["next"], F.size(parts))))

    return let(F.when(found.contains("@"), F.array(found)).otherwise(F.split(found, START)), scan)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every valid personal value in ``column`` replaced by its pseudonym."""
    text = F.col(column)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: replaced(m, key))
    # The texts between the matches are one more than the matches.
    between = F.split(text, ANY, -1)
    new = F.array_join(F.zip_with(between, found, lambda t, m: F.concat(t, F.coalesce(m, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike(ANY), new).otherwise(text))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal values replaced; ``changed`` marks those that had any.

    The key comes from ``key`` or the session's setting ``spark.supplyscope.pseudonyms.secret``.
    Without either a fresh random one is drawn, so values are linked within this call only.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (pseudonymise(docs.withColumn("before", F.xxhash64("text")), key)
            .select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed")))
