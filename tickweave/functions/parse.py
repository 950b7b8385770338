"""Tolerant conversions from feed text to typed values.

Every conversion yields null instead of failing, so one bad message never
stops a job (Spark 4 runs with ANSI casts, which would raise).
"""

from pyspark.sql import Column, functions as F

from tickweave.schemas import PRICE_TYPE

# Feed time text: 24-hour clock, no zone, meaning UTC.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# A bare JSON number reaches us as the parser's number text, which writes very
# small and large ones as 1.0E-5; quoted values must be plain decimals.
NUMBER_TEXT = r"^([+-]?[0-9]+(\.[0-9]+)?|-?[1-9]\.[0-9]+E-?[0-9]+)$"

MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC, or null when the text has any other
    shape or names no real time (month 13, 24:61, Feb 30, epoch digits)."""
    c = _col(c)
    return F.when(
        c.rlike(TIME_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(TIME_PATTERN + "X")),
    )


def decimal_number_text(c) -> Column:
    """True when text is a decimal number (plain, or a parser number text)."""
    return F.coalesce(_col(c).rlike(NUMBER_TEXT), F.lit(False))


def plain_decimal(c, to_type=PRICE_TYPE) -> Column:
    """Decimal-number text to ``to_type``; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(to_type))


def plain_integer(c) -> Column:
    """Integer text to bigint; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def minute_of(ts) -> Column:
    """Whole UTC minutes since the epoch, as bigint."""
    return F.floor(F.unix_micros(_col(ts)) / MICROS_PER_MINUTE).cast("bigint")


def minute_start(minute) -> Column:
    """Inverse of :func:`minute_of`: the timestamp at the start of a minute."""
    return F.timestamp_micros(_col(minute) * MICROS_PER_MINUTE)


def single_json(text) -> Column:
    """The text when it is one JSON value, or null when it is in single quotes or more follows the value.

    Spark's JSON functions stop reading after the first value.  An object
    whose first closing brace ends the text stands alone; any other text must
    be the only element of the array that brackets around it make.  They also
    take single quotes for double ones, so texts with a single quote are read
    once more without that.
    """
    text = _col(text)
    flat = F.startswith(text, F.lit("{")) & (F.locate("}", text) == F.length(F.rtrim(text)))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.concat(F.lit('{"value": '), text, F.lit("}"))
    strict = F.from_json(inside, "value string", {"allowSingleQuotes": "false"})["value"].isNotNull()
    return F.when((flat | alone) & (~F.contains(text, F.lit("'")) | strict), text)


def is_json_object(text) -> Column:
    """True when text is a JSON object (not an array, literal or broken text) and nothing else."""
    return F.json_object_keys(single_json(text)).isNotNull()
