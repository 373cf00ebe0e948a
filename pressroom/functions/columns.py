"""Column expressions used across the jobs.

Everything here composes built-in Spark functions so it stays inside
whole-stage code generation.  Time bucketing is done on epoch microseconds,
so UTC days and hours do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A typed date: four-digit year, 1-2 digit month and day, joined by '-'.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Strict Base64: the alphabet, then at most two '=' of padding.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"

# English month names, January first.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
# French month names, janvier first (lower case, precomposed accents).
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                 "août", "septembre", "octobre", "novembre", "décembre"]
# French abbreviated month names, janvier first, with their dots.
FRENCH_MONTHS_SHORT = ["janv.", "févr.", "mars", "avr.", "mai", "juin", "juil.",
                       "août", "sept.", "oct.", "nov.", "déc."]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * MICROS_PER_HOUR)


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text to a date; null unless it is a real calendar date."""
    t = _c(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (an emoji outside the BMP counts two)."""
    return (F.octet_length(F.encode(_c(text), "UTF-16BE")) / 2).cast("long")


def base64_text(content: Column | str) -> Column:
    """Padded standard Base64 of binary content, without line breaks."""
    return F.regexp_replace(F.base64(_c(content)), r"[\r\n]", "")


def strict_base64_ok(text: Column | str) -> Column:
    """True when text is strict Base64 (alphabet, valid padding, valid length)."""
    t = _c(text)
    data_len = F.length(F.regexp_replace(t, "=+$", ""))
    pad = F.length(t) - data_len
    return (t.rlike(BASE64_TEXT)
            & ((data_len % 4) != 1)
            & ((pad == 0) | ((F.length(t) % 4) == 0)))


def strict_base64_decode(text: Column | str) -> Column:
    """Decoded bytes of strict Base64 text, else null."""
    t = _c(text)
    return F.when(strict_base64_ok(t), F.try_to_binary(t, F.lit("base64")))


def fold_accents(text: Column | str) -> Column:
    """Fold exactly the five lower-case letters ç é è à ù to c e e a u."""
    return F.translate(_c(text), "çéèàù", "ceeau")


def _month_name(d: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def english_date(d: Column | str, long: bool = False) -> Column:
    """'May 8, 2008' (medium) or 'May 8, 2008' with the full month name (long)."""
    d = _c(d)
    month = _month_name(d, ENGLISH_MONTHS)
    if not long:
        month = F.substring(month, 1, 3)
    return F.when(d.isNotNull(), F.format_string(
        "%s %d, %s", month, F.dayofmonth(d), F.lpad(F.year(d).cast("string"), 4, "0")))


def french_date(d: Column | str, long: bool = False) -> Column:
    """'8 mai 2008'; abbreviated month names with their dots unless long."""
    d = _c(d)
    month = _month_name(d, FRENCH_MONTHS if long else FRENCH_MONTHS_SHORT)
    return F.when(d.isNotNull(), F.format_string(
        "%d %s %s", F.dayofmonth(d), month, F.lpad(F.year(d).cast("string"), 4, "0")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def json_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it is one complete JSON object, else null.

    ``try_parse_json`` ignores what follows the first value.  The text is
    therefore parsed as the first of two fields: only if nothing but one value
    stands there does the parser reach the second field and find just two.
    The second field's name does not occur in the text, being longer where the short one might.
    An object that names a field twice is no valid object: which value it means is anyone's guess.
    """
    t = _c(text)
    end = F.when(t.contains("end"), F.repeat(F.lit("end"), F.length(t))).otherwise(F.lit("end"))
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit(',"'), end, F.lit('":0}')))

    def checked(parsed: Column) -> Column:
        fields = F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>"))
        v = F.try_variant_get(parsed, "$.v", "variant")
        return F.when((F.size(fields) == 2) & F.array_contains(fields, end) & F.schema_of_variant(v).startswith("OBJECT"), v)

    return let(whole, checked)


def key_namespace(key: Column | str) -> Column:
    """Collection of a key: the text before its first '-', null without '-'."""
    k = _c(key)
    return F.when(k.contains("-"), F.substring_index(k, "-", 1))
