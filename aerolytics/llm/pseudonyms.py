"""Replace personal values in text by pseudonyms of the same format.

Card, account, social security and telephone numbers, network addresses, dates,
e-mail names and access keys are run through a keyed Feistel network over their own format: a
date becomes a date, a valid card number a valid card number.  The network is a
permutation, so different values stay different, equal ones get equal
pseudonyms in every document, and nothing needs to be stored.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.llm.columns import free_names

ROUNDS = 8
#: The session setting that holds the secret key.
KEY_SETTING = "spark.aerolytics.pseudonyms.key"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_START, _END = "(?<![0-9A-Za-z]|[0-9][/.-])", "(?![0-9A-Za-z]|[/.-][0-9])"
_CARD = (
    "(?<![0-9A-Za-z])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}(?:[ -][0-9]{3}(?![ -]?[0-9A-Za-z]))?"
    "|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])"
)
#: With a country code.  The usual groupings come first: a number that follows is not part of them.
_WORLD_PHONE = (
    "\\+(?:[1-9][0-9]{7,14}"
    "|[0-9]{1,3}(?:[ .-]?\\([0-9]{2,4}\\)[ .-]?|[ .-][0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
    "|[1-9][0-9]{0,2}(?:[.][0-9]{1,4}){3,5}"
    "|[1-9](?:[ ()/-]{0,3}[0-9]){7,14})(?![0-9])"
)
#: Without one: three, three and four digits, or a leading zero.  Digits in one piece could be any number.
_LOCAL_PHONE = (
    f"(?:(?:\\([0-9]{{3}}\\)[ .-]?|{_START}(?:1[ .-])?[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
    f"|{_START}0[1-9](?:[ .-][0-9]{{2}}){{4}}"
    f"|(?:\\(0[0-9]{{1,4}}\\) ?|{_START}0[0-9]{{1,4}}[ /-])"
    f"(?:[0-9]{{3,4}}[ -][0-9]{{3,4}}|[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{2}}|[0-9]{{5,8}})){_END}"
)
_PHONE = f"(?:{_WORLD_PHONE}|{_LOCAL_PHONE})"
#: What stays of a telephone number: its country code, and a zero that is dialled only without it.
_COUNTRY = "^(?:\\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?: ?\\(0\\))?|1(?=[ .-]))"
_ADDRESS = f"(?<![0-9.])(?:{_OCTET}[.]){{3}}{_OCTET}(?![0-9]|[.][0-9])"
#: Version 6, of the ranges that are given out; the first group stays.
_GROUP = "[0-9A-Fa-f]{1,4}"
_ADDRESS6 = (
    "(?<![0-9A-Za-z:.])(?:[23][0-9A-Fa-f]{3}|[fF][c-eC-E][0-9A-Fa-f]{2})"
    f"(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![0-9A-Za-z:])"
)
#: Bank accounts: country, two check digits, and up to 30 characters in one piece or in fours.
_ACCOUNT = (
    "(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}"
    "(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?![0-9A-Za-z])"
)
#: United States social security numbers; some areas, and zeros alone, are never given out.
_SOCIAL = f"{_START}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_END}"
_YEAR, _PART = "(?:18|19|20|21)[0-9]{2}", "[0-9]{1,2}"
_MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
_DATE = (
    f"(?:(?<![0-9A-Za-z-]){_YEAR}(?:-[0-9]{{2}}-[0-9]{{2}}(?=T[0-9]|(?![0-9A-Za-z-]))|(?:/{_PART}/{_PART}|[.][0-9]{{2}}[.][0-9]{{2}}){_END})"
    f"|{_START}{_PART}(?:/{_PART}/|-{_PART}-|[.]{_PART}[.]| {_MONTH} ){_YEAR}{_END}"
    f"|(?<![0-9A-Za-z]){_MONTH} {_PART}, {_YEAR}{_END})"
)
#: A domain has 127 labels of 63 characters at most; without a bound, long rows of dots exhaust the stack.
_MAIL = "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]++@(?:[A-Za-z0-9-]{1,63}+[.]){1,127}[A-Za-z]{2,}"
_KEY = "(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
#: Access keys that start with the mark of the service that issued them; the mark stays.
_MARK = "(?:A[KS]IA|gh[oprsu]_|sk-|xox[abprs]-|AIza)"
_TOKEN = (
    f"(?<![0-9A-Za-z_-])(?={_MARK})(?:A[KS]IA[0-9A-Z]{{16}}|gh[oprsu]_[0-9A-Za-z]{{36,255}}"
    "|(?:sk|xox[abprs])-(?=[A-Za-z_-]*[0-9])[0-9A-Za-z_-]{20,255}|AIza[0-9A-Za-z_-]{35})(?![0-9A-Za-z_-])"
)
_VALUE = f"{_MAIL}|(?=[0-9+(ADFJMNOSf])(?:{_ADDRESS}|{_ADDRESS6}|{_DATE}|{_CARD}|{_SOCIAL}|{_PHONE})|{_ACCOUNT}|{_TOKEN}|{_KEY}"

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


def _number(digest: Column, at: Column | int, length: int) -> Column:
    """Some hexadecimal digits of a digest as a number."""
    return F.conv(F.substr(digest, F.lit(at), F.lit(length)), 16, 10).cast("long")


def permuted_number(high: Column, low: Column, highs: int, lows: int, key: str) -> Column:
    """A pair below (highs, lows) as another such pair, in a struct of high and low."""

    def step(pair: Column, turn: Column) -> Column:
        def moved(part: str, by: str, size: int) -> Column:
            digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(f"{by}{size}"), turn, by_value[by]), 256)
            return (pair[part] + _number(digest, 1, 12)) % size

        by_value = {"low": pair["low"]}
        by_value["high"] = high_now = moved("high", "low", highs)
        return F.struct(high_now.alias("high"), moved("low", "high", lows).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step)


def permuted_text(value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """A text as another one in which every character stays in its alphabet;
    characters of no alphabet stay as they are."""

    def shifted(part: Column, digest: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            by = _number(digest, at % 16 * 4 + 1, 4)
            moved = char
            for letters in alphabets:
                place = (F.instr(F.lit(letters), char) - 1 + by) % len(letters)
                inside = (char != "") & F.contains(F.lit(letters), char)
                moved = F.when(inside, F.substr(F.lit(letters), place.cast("int") + 1, F.lit(1))).otherwise(moved)
            return moved

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def step(halves: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, halves["right"]), 256)
        return F.struct(halves["right"].alias("left"), shifted(halves["left"], digest).alias("right"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("left"), F.substr(value, middle + 1).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: F.concat(h["left"], h["right"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _grouped(digits: Column, form: Column, between: str = "[^0-9]") -> Column:
    """The digits in the places of another text's digits, or of all that isn't ``between``."""

    def one(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(form, F.lit(1), at + 1), between, ""))
        return F.when(char.rlike(between), char).otherwise(F.substr(digits, place, F.lit(1)))

    return F.array_join(F.transform(F.split(form, ""), one), "")


def _card(value: Column, key: str) -> Column:
    """A number with a right check digit as another one, in the same grouping.
    Three digits after four groups of four belong to it only if the check digit says so."""
    valid = F.call_function("luhn_check", _digits(value))
    number = F.when(valid | ~value.rlike("[ -]"), value).otherwise(F.substr(value, F.lit(1), F.lit(19)))
    digits = _digits(number)
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    new = _grouped(F.concat(body, F.get(check, 0).cast("string")), number)
    return F.when(F.call_function("luhn_check", digits), F.concat(new, F.substr(value, F.length(number) + 1))).otherwise(value)


def _remainder(text: Column) -> Column:
    """A text of digits and capitals, read as a number in which A is 10 and Z is 35, modulo 97."""

    def step(rest: Column, char: Column) -> Column:
        number = F.instr(F.lit(DIGITS + UPPER), char) - 1
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """An account number with right check digits as another one of its country.
    Words in capitals may follow: the longest part that is valid counts."""

    def valid(part: Column) -> Column:
        plain = F.replace(part, F.lit(" "))
        return _remainder(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))) == 1

    def moved(part: Column) -> Column:
        country = F.substr(part, F.lit(1), F.lit(2))
        body = permuted_text(F.substr(F.replace(part, F.lit(" ")), F.lit(5)), key, (DIGITS, UPPER))
        check = F.lpad((98 - _remainder(F.concat(body, country, F.lit("00")))).cast("string"), 2, "0")
        return F.concat(_grouped(F.concat(country, check, body), part, " "), F.substr(value, F.length(part) + 1))

    groups = F.split(value, " ")
    parts = F.transform(F.sequence(F.least(F.lit(3), F.size(groups)), F.size(groups)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    longest = F.slice(F.reverse(F.filter(parts, valid)), 1, 1)
    return F.coalesce(F.get(F.transform(longest, moved), 0), value)


def _social(value: Column, key: str) -> Column:
    """A number of one of 898 areas, 99 groups and 9999 serials as another one."""
    part = F.transform(F.split(value, "-"), lambda p: p.cast("int"))
    area = part[0] - F.when(part[0] > 666, 2).otherwise(1)
    new = permuted_number(area, (part[1] - 1) * 9999 + part[2] - 1, 898, 99 * 9999, key)

    def written(n: Column) -> Column:
        area = n["high"] + F.when(n["high"] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, F.floor(n["low"] / 9999) + 1, n["low"] % 9999 + 1)

    return F.get(F.transform(F.array(new), written), 0)


def _after(mark: str, value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """All characters after the mark that a value starts with change."""
    start = F.regexp_extract(value, f"^{mark}", 0)
    return F.concat(start, permuted_text(F.substr(value, F.length(start) + 1), key, alphabets))


def _phone(value: Column, key: str) -> Column:
    """All digits after the country code change; the grouping doesn't count."""
    country = F.regexp_extract(value, _COUNTRY, 0)
    number = F.substr(value, F.length(country) + 1)
    return F.concat(country, _grouped(permuted_text(_digits(number), key, (DIGITS,)), number))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, "[.]"), lambda p: p.cast("long"))
    new = permuted_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key)
    pairs = F.flatten(F.transform(F.array(new["high"], new["low"]), lambda n: F.array(F.floor(n / 256), n % 256)))
    return F.array_join(pairs.cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """A day of 1800 to 2199 as another, written alike: these are 189 * 773 days.

    With slashes or hyphens the month comes first, unless that number is above
    12.  Such a date becomes one whose day is above 12 too, so that no other
    date is written like it.
    """
    first = F.lit("1800-01-01").cast("date")
    day_first = ~F.contains(value, F.lit(".")) & value.rlike("^(?:1[3-9]|[23][0-9])[/-]")
    numbers = F.when(value.rlike(f"^{_YEAR}"), "yyyy-MM-dd").when(day_first | F.contains(value, F.lit(".")), "dd-MM-yyyy").otherwise("MM-dd-yyyy")
    short = value.rlike("(?<![0-9])[0-9](?![0-9])")
    numbers = F.when(short, F.replace(F.replace(numbers, F.lit("MM"), F.lit("M")), F.lit("dd"), F.lit("d"))).otherwise(numbers)
    month = F.when(value.rlike("[A-Z][a-z]{3}"), "MMMM").otherwise("MMM")
    named = F.when(value.rlike("^[A-Z]"), F.concat(month, F.lit(" d, yyyy"))).otherwise(F.concat(F.lit("d "), month, F.lit(" yyyy")))
    form = F.when(value.rlike("[A-Z]"), named).otherwise(numbers)

    def moved(day: Column) -> Column:
        new = permuted_number(F.floor(day / 773), day % 773, 189, 773, key)
        return F.get(F.transform(F.array(new), lambda n: (n["high"] * 773 + n["low"]).cast("int")), 0)

    def step(day: Column, turn: Column) -> Column:
        again = (turn == 1) | (day_first & (F.dayofmonth(F.date_add(first, day)) <= 12))
        return F.when(again, moved(day)).otherwise(day)

    day = F.datediff(F.call_function("try_to_date", F.translate(value, "/.", "--"), form), first)
    new = F.call_function("date_format", F.date_add(first, F.aggregate(F.sequence(F.lit(1), F.lit(64)), day, step)), form)
    mark = F.when(F.contains(value, F.lit("/")), "/").when(F.contains(value, F.lit(".")), ".").otherwise("-")
    return F.coalesce(F.replace(new, F.lit("-"), mark), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value that isn't valid stays as it is.

    Network addresses of version 6 are linked only where they are written alike.
    """
    name = F.substring_index(value, "@", 1)
    hexadecimal = permuted_text(F.lower(value), key, (HEX,))
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(permuted_text(name, key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{_ADDRESS6}$"), _after("[^:]*:", F.lower(value), key, (HEX,)))
        .when(value.rlike(f"^{_DATE}$"), _date(value, key))
        .when(value.rlike(f"^{_CARD}$"), _card(value, key))
        .when(value.rlike(f"^{_SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{_ACCOUNT}$"), _account(value, key))
        .when(value.rlike(f"^{_TOKEN}$"), _after(_MARK, value, key))
        .when(value.rlike(f"^{_PHONE}$"), _phone(value, key))
        .when(value == F.upper(value), F.upper(hexadecimal))
        .otherwise(hexadecimal)
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Documents with pseudonyms in their text and ``n_pseudonyms``, the number
    of values that changed (a column of this name is replaced).

    Everything around the values stays, null and empty texts too.  ``n_chars`` is
    kept in step with the text.
    """
    found = F.regexp_extract_all(text, F.lit(f"({_VALUE})"))
    around = F.split(text, _VALUE, -1)
    likely = F.col(text).rlike("[0-9@]") & F.col(text).rlike(_VALUE)
    docs = docs.drop("n_pseudonyms")
    values, pseudonyms = free_names(docs, "values", "pseudonyms")
    docs = docs.withColumn(values, F.when(likely, F.struct(found.alias("old"), around.alias("around"))))
    old, around = F.col(values)["old"], F.col(values)["around"]
    docs = docs.withColumn(pseudonyms, F.transform(old, lambda v: pseudonym(v, key)))
    pieces = F.zip_with(around, pseudonyms, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(old, pseudonyms, lambda a, b: a != b), lambda x: x))
    out = docs.withColumns(
        {
            text: F.when(F.col(values).isNotNull(), F.array_join(pieces, "")).otherwise(F.col(text)),
            "n_pseudonyms": F.when(F.col(values).isNotNull(), changed).otherwise(0),
        }
    )
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_pseudonyms") > 0, F.length(text)).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out.drop(values, pseudonyms)


def secret_key(spark: SparkSession) -> str:
    """The key that the session names.  Without one, a random key is drawn for this
    session: pseudonyms then can't be linked with those of another run."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their personal values replaced."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), secret_key(spark))
