"""Timestamp text on the wire: parsing and formatting, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'T' or one space between date and time, seconds required,
# optional fraction, optional trailing 'Z'. Zone-less text means UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def parse_instant(text: Column) -> Column:
    """ISO text to TIMESTAMP, or null when the text is not an ISO date-time.

    The text is pinned to UTC by appending 'Z', so the result does not depend on
    the session time zone.
    """
    pinned = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), pinned.try_cast("timestamp"))


def format_instant(ts: Column) -> Column:
    """Zone-less ISO text (yyyy-MM-ddTHH:mm:ss), with microseconds only when non-zero.

    Uses the session time zone, which the jobs pin to UTC.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.lpad(micros.cast("string"), 6, "0")
    return F.when(ts.isNull(), F.lit(None)).when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), frac))
