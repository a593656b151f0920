"""Decoding of raw log payloads into typed columns.

Every decoder returns native expressions (``try_parse_json``, ``rlike``,
``try_to_timestamp``, ``split``, ``try_cast``): nothing leaves the JVM, and
undecodable values become a ``valid = false`` flag instead of an error, so a
job can keep, drop or quarantine them. Timestamps are parsed in the session
time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click payloads: {"timestamp": "dd-MM-yyyy HH:mm:ss:SSS", "page": "..."}.
CLICK_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss:SSS"

# Phone messages: {"number": "...", "date": "yyyy-MM-dd HH:mm:ss"}.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Measurements: four decimal numbers, optionally quoted, extra fields ignored.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def shape_of(fmt: str) -> str:
    """Regex for the exact text shape of an all-numeric datetime pattern (one digit per pattern letter)."""
    special = set("\\^$.|?*+()[]{}")
    parts = ["[0-9]" if ch.isalpha() else ("\\" + ch if ch in special else ch) for ch in fmt]
    return "^" + "".join(parts) + r"\z"


def strict_time(text: Column, fmt: str) -> Column:
    """Parse ``text`` only when it has exactly the shape of ``fmt`` and names a real time.

    A cast reads standard times in a fraction of what a pattern takes, so times
    with all parts from year to second are put in that order first.
    """
    part = lambda letters: F.substring(text, fmt.index(letters) + 1, len(letters))
    letters = sorted(filter(str.isalpha, fmt))
    if fmt == MESSAGE_TIME_FORMAT:
        time = text.try_cast("timestamp")
    elif letters in (sorted("yyyyMMddHHmmss"), sorted("yyyyMMddHHmmssSSS")):
        date, clock = F.concat_ws("-", part("yyyy"), part("MM"), part("dd")), F.concat_ws(":", part("HH"), part("mm"), part("ss"))
        fraction = [F.lit("."), part("SSS")] if "S" in letters else []
        time = F.concat(date, F.lit(" "), clock, *fraction).try_cast("timestamp")
    else:
        time = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(text.rlike(shape_of(fmt)), time)


def json_values(value: Column) -> Column:
    """The JSON values of a payload and, behind them, an end mark; null if it is no JSON.

    Two elements mean that the payload was one JSON value and nothing else.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]'))), "$", "array<variant>")


def json_text(field: Column) -> Column:
    """The text of a parsed JSON value, if that is a string."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode_delimited_numbers(value: Column, count: int = 4, sep: str = ",") -> tuple[Column, list[Column]]:
    """(valid, [d1..dn]) from a delimited payload with quotes removed.

    Valid when there are at least ``count`` fields and each of the first
    ``count`` is a decimal number; extra fields are ignored.
    """
    fields = F.split(F.regexp_replace(value, '"', ""), sep, -1)
    texts = [F.get(fields, i) for i in range(count)]
    ok = F.lit(True)
    for t in texts:
        ok = ok & F.coalesce(t.rlike(DECIMAL_SHAPE), F.lit(False))
    valid = F.coalesce(value.isNotNull() & (F.size(fields) >= count) & ok, F.lit(False))
    numbers = [F.when(valid, t.try_cast("double")) for t in texts]
    return valid, numbers
