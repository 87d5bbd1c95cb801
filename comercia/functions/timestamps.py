"""Timestamp expressions for document dates (extended-JSON ``$date`` or plain text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _date_member(raw: Column) -> Column:
    """The ``$date`` member of a JSON object, or null unless it is a JSON string."""
    member = F.try_variant_get(F.try_parse_json(raw), '$["$date"]', "variant")
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), member.cast("string"))


def timestamp_form(raw: Column) -> Column:
    """'wrapped' when ``raw`` is a JSON object with a string ``$date``, else 'plain'."""
    return F.when(_date_member(raw).isNotNull(), F.lit("wrapped")).otherwise(F.lit("plain"))


def timestamp_text(raw: Column) -> Column:
    """The date text: the ``$date`` string with every 'Z' removed, or ``raw`` itself."""
    member = _date_member(raw)
    return F.when(member.isNotNull(), F.replace(member, F.lit("Z"), F.lit(""))).otherwise(raw)


def parse_mixed_timestamp(raw: Column) -> Column:
    """Parse a wrapped or plain document time as TIMESTAMP_NTZ; unreadable gives null.

    'T' or a space may separate date and time; fractions are kept to microseconds;
    no zone conversion takes place.
    """
    return timestamp_text(raw).try_cast("timestamp_ntz")


def to_extended_date(ts: Column) -> Column:
    """Render a time as ``{"$date":"YYYY-MM-DDTHH:MM:SSZ"}`` in whole seconds."""
    # Text from a cast is free of the session's zone; date_format goes through it.
    text = ts.cast("string")
    return F.concat(F.lit('{"$date":"'), F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit('Z"}'))


def month_of(ts: Column) -> Column:
    """Calendar month 'YYYY-MM' of a TIMESTAMP_NTZ, with no zone shift."""
    return F.substring(ts.cast("string"), 1, 7)


def text_timestamp(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with '.ffffff' (trailing zeros cut) only if non-zero."""
    return ts.cast("string")
