"""Format-preserving pseudonyms for personal data.

Card and phone numbers, social security numbers, IPv4 addresses, dates and
the names in e-mail addresses are replaced by a keyed permutation of the same
format (a Feistel network over the format's values).  A value gets the same
pseudonym in every document, so records stay linked, and two values never share
one.  Numbers are validated first: cards by their check digit, which the
pseudonym has too, addresses by their range, dates by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.spans import replace_matches

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Numbers with a country code in other groups, and those in pairs after a 0; ten digits alone could be any number.
ABROAD = r"(?<![\d+])(?:\+\d{1,3}(?:[ .-]\d{2,8}){2,4}|0\d(?:[ .-]\d\d){4})(?!\d)"
CARD = r"(?<![\dA-Za-z])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\dA-Za-z])"
ANY = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, PHONE, ABROAD, CARD])
#: 400 calendar years from 1800 on have 189 * 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def permute(value: Column, sides: tuple[int, int], key: str) -> Column:
    """Keyed permutation of the integers from 0 to the product of ``sides``, less one."""
    a, b = sides

    def code(side: Column, turn: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), turn, side), 256), 1, 13), 16, 10).cast("long")

    def turn(state: Column, k: Column) -> Column:
        return F.struct(
            F.when(k % 2 == 0, F.pmod(state["a"] + code(state["b"], k), F.lit(a))).otherwise(state["a"]).alias("a"),
            F.when(k % 2 == 1, F.pmod(state["b"] + code(state["a"], k), F.lit(b))).otherwise(state["b"]).alias("b"),
        )

    start = F.struct(F.floor(value / b).cast("long").alias("a"), F.pmod(value, F.lit(b)).cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: s["a"] * b + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order; punctuation stays."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    step = lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next")))
    return F.aggregate(F.split(template, ""), start, step, lambda s: s["out"])


def _check_sum(digits: Column, skip: int) -> Column:
    """Sum of the check-digit rule over ``digits``, doubling every second one from the right, the last first if ``skip`` is 0."""
    def one(c: Column, i: Column) -> Column:
        twice = c.cast("int") * F.when((i + skip) % 2 == 0, 2).otherwise(1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), one), F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0)))


def _card(m: Column, key: str) -> Column:
    digits = _digits(m)
    body, size = F.substring(digits, F.lit(1), F.length(digits) - 1), F.length(digits)
    new = F.when(size == 16, F.lpad(permute(body.cast("long"), (10**7, 10**8), key).cast("string"), 15, "0"))
    for n in (13, 14, 15):
        new = new.when(size == n, F.lpad(permute(body.cast("long"), (10 ** ((n - 1) // 2), 10 ** (n // 2)), key).cast("string"), n - 1, "0"))
    full = F.concat(new, F.pmod(-_check_sum(new, 0), F.lit(10)).cast("string"))
    return F.when(_check_sum(digits, 1) % 10 == 0, _fill(m, full)).otherwise(m)


def _phone(m: Column, key: str) -> Column:
    """The last ten digits permuted, or the last six of a shorter number."""
    digits, out = _digits(m), m
    for size, least in ((6, 8), (10, 10)):
        code, line = F.substring(digits, F.lit(1), F.length(digits) - size), F.right(digits, F.lit(size))
        half = 10 ** (size // 2)
        new = _fill(m, F.concat(code, F.lpad(permute(line.cast("long"), (half, half), key).cast("string"), size, "0")))
        out = F.when(F.length(digits) >= least, new).otherwise(out)
    return out


def _address(m: Column, key: str) -> Column:
    parts = F.transform(F.split(m, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    new = permute(number, (2**16, 2**16), key)
    text = F.array_join(F.transform(F.array(*[F.lit(2**k) for k in (24, 16, 8, 0)]), lambda d: (F.floor(new / d) % 256).cast("string")), ".")
    return F.when(F.array_max(parts) <= 255, text).otherwise(m)


def _date(m: Column, key: str) -> Column:
    """A day of the same format.

    With slashes, the month is first unless that number is above 12.  Dates that
    begin with such a day get another one that does: permuted again until it is.
    """
    out, date = m, lambda day: F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"\.", "dd.MM.yyyy"), (r"^(?:0\d|1[0-2])/", "MM/dd/yyyy"), (r"^(?:1[3-9]|[23]\d)/", "dd/MM/yyyy")):
        day = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = permute(day, DAYS, key)
        if form == "dd/MM/yyyy":
            again = lambda d, _: F.when(F.dayofmonth(date(d)) > 12, d).otherwise(permute(d, DAYS, key))
            new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), new, again)
        out = F.when(m.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(date(new), form)).otherwise(out)
    return out


def _email(m: Column, key: str) -> Column:
    """The name before the @ with each half's letters and digits shifted by a code of the other half, in turns."""
    name = F.substring_index(m, "@", 1)
    half = F.floor((F.length(name) + 1) / 2).cast("int")

    def shift(own: Column, other: Column, k: Column) -> Column:
        code = lambda i: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), k, i, other), 256), 1, 8), 16, 10).cast("long")

        def one(c: Column, i: Column) -> Column:
            out = c
            for first, size in (("0", 10), ("a", 26), ("A", 26)):
                last = chr(ord(first) + size - 1)
                out = F.when(c.between(first, last), F.char(F.pmod(F.ascii(c) - ord(first) + code(i), F.lit(size)) + ord(first))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(own, ""), one), "")

    def turn(s: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(F.when(even, shift(s["a"], s["b"], k)).otherwise(s["a"]).alias("a"), F.when(even, s["b"]).otherwise(shift(s["b"], s["a"], k)).alias("b"))

    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    new = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: F.concat(s["a"], s["b"]))
    return F.concat(new, F.lit("@"), F.substring_index(m, "@", -1))


def pseudonym(m: Column, key: str) -> Column:
    """Pseudonym of one value that matched ``ANY``; a number or date that isn't valid stays as it is."""
    whole = lambda pattern: m.rlike(f"^(?:{pattern})$")
    return (
        F.when(m.contains("@"), _email(m, key)).when(whole(ADDRESS), _address(m, key)).when(whole(DATE), _date(m, key))
        .when(whole(SOCIAL), _fill(m, F.lpad(permute(_digits(m).cast("long"), (10**4, 10**5), key).cast("string"), 9, "0")))
        .when(whole(PHONE) | whole(ABROAD), _phone(m, key)).otherwise(_card(m, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with all personal data replaced, and ``n_values``, the number of values found, valid or not.

    Null texts become empty; rows that repeat are treated alike.  The work is done row by row, without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.when(F.col("text").rlike(r"\d|@"), replace_matches(F.col("text"), ANY, lambda m: pseudonym(m, key))).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").rlike(r"\d|@"), F.regexp_count("text", F.lit(ANY))).otherwise(0).cast("long").alias("n_values"),
    )
