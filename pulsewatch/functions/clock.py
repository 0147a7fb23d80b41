"""Reading timestamps written as text by senders and by the tracker."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a stated zone: date, 'T', time, optional fraction, then Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
# The same, accepting a fraction of any length.
ISO_INSTANT_ANY_FRACTION_PATTERN = ISO_INSTANT_PATTERN.replace("{1,9}", "+")
# Datetime format of zoned ISO text with an optional fraction of up to nine digits.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Epoch milliseconds written as plain decimal digits.
EPOCH_MILLIS_PATTERN = r"^[0-9]+\z"
# Largest epoch-milliseconds value a microsecond timestamp can hold.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def parse_iso_instant(text, pattern: str = ISO_INSTANT_PATTERN) -> Column:
    """The UTC instant of zoned ISO text, fraction cut (not rounded) to micros.

    NULL when the text does not match ``pattern`` or names an impossible
    date.  The pattern check is one regular expression; the parse itself is
    Spark's datetime parser, which truncates fractions beyond microseconds.
    """
    t = _c(text)
    if pattern != ISO_INSTANT_PATTERN:
        # Longer fractions than the parser reads: keep the first nine digits.
        t = F.regexp_replace(t, r"(\.[0-9]{9})[0-9]+", "$1")
    # The parser refuses offsets beyond 18 hours, so it reads the clock as UTC and the offset is taken off here.
    zone = F.when(F.endswith(t, F.lit("Z")), F.lit("+00:00")).otherwise(F.right(t, F.lit(6)))
    offset = F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 5, 2).try_cast("int") * 60
    offset = F.when(F.startswith(zone, F.lit("-")), -offset).otherwise(offset)
    clock = F.try_to_timestamp(F.regexp_replace(t, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", "Z"), F.lit(ISO_INSTANT_FORMAT))
    return F.when(_c(text).rlike(pattern), F.timestamp_micros(F.unix_micros(clock) - offset.cast("long") * 1_000_000))


def parse_sender_time(text) -> Column:
    """A sender's clock reading as a UTC timestamp.

    Accepts zoned ISO-8601 text (Z or an offset, fraction of 1 to 9 digits,
    cut to microseconds) and plain digits meaning epoch milliseconds.  Text
    without a zone, with stray characters or blanks gives NULL.
    """
    t = _c(text)
    digits = t.try_cast("long")
    in_range = digits <= F.lit(MAX_EPOCH_MILLIS)
    millis = F.when(t.rlike(EPOCH_MILLIS_PATTERN) & in_range, F.timestamp_millis(digits))
    return F.coalesce(parse_iso_instant(t), millis)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
