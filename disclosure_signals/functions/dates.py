"""Date and time helpers: partition derivation and strict timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition used when a filing carries no filed_date at all, and when its
# filed_date is shorter than a full 'YYYY-MM-DD' date.
ABSENT_DATE_PARTITION = (2026, 1)
SHORT_DATE_PARTITION = (2026, 7)

# Accuracy of approximate percentiles: relative rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

# An integer as a lenient integer parser reads it: optional sign, digits, surrounding white space.
_INT_PIECE = "^(?U)\\s*\\+?[0-9]+\\s*$"

# 'YYYY-MM-DDTHH:MM:SS' exactly.
ISO_SECONDS = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def date_pieces(filed_date: Column) -> tuple[Column, Column]:
    """First two '-'-separated pieces of the first 10 characters, as text."""
    parts = F.split(F.substring(filed_date, 1, 10), "-", -1)
    return F.get(parts, 0), F.get(parts, 1)


def piece_to_int(piece: Column) -> Column:
    """Integer value of a date piece, or NULL when it is not an integer."""
    digits = F.regexp_replace(piece, "(?U)^\\s*\\+?|\\s*$", "")
    return F.when(piece.rlike(_INT_PIECE), digits.try_cast("int"))


def strict_utc_seconds(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS' (valid calendar date and time) as a UTC timestamp, else NULL."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.when(text.rlike(ISO_SECONDS), parsed)


def valid_date_prefix(text: Column) -> Column:
    """The calendar date of a text starting with a valid 'YYYY-MM-DD', else NULL."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date"))
