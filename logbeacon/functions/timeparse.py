"""Strict ISO-8601 event-time parsing.

Accepted text: ``YYYY-MM-DDTHH:MM:SS``, an optional fraction of one to six
digits and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset.  Text without
an offset is a UTC time; text with one is converted to UTC.  Anything else,
impossible dates such as February 30 included, gives NULL, so no bad time
ever raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def iso_timestamp(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))
