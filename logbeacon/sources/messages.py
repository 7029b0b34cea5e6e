"""Parsing of log-topic messages into typed log rows.

A message body is meant to be one JSON object with the twelve raw log
fields.  ``from_json`` reads it with a fixed schema: names match exactly,
unknown fields are ignored, single-quoted JSON is accepted, and an integer
field that holds a quoted number, a fraction or a value beyond 32 bits is
NULL while the rest of the row is kept.  The event time must be strict
ISO-8601 text; a message without one is dropped, and the quarantine view
gives each dropped message with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.timeparse import iso_timestamp
from logbeacon.schema import RAW_LOG_COLUMNS, RAW_LOG_SCHEMA

# Single-quoted names and strings are accepted; NaN and Infinity, which are
# not JSON, are not.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def parsed_once(frame: DataFrame, keep: tuple[str | Column, ...], parsed: Column, name: str = "body") -> DataFrame:
    """``frame`` with ``parsed`` computed exactly once per row as column ``name``.

    The parse is produced by a one-row generator: Catalyst cannot inline a
    generator's output into later filters and projections, so a filter on a
    parsed field does not re-parse the text (measured: half the time of the
    plan where the parse was copied into the filter).
    """
    return frame.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def one_object(value: str, schema: str, options: dict[str, str]) -> Column:
    """``value`` read as the only element of a list, with an end mark after it.

    On its own, ``from_json`` stops after the first object and ignores what
    follows.  Inside a list any further text breaks the document or adds an
    element; ``only_object`` then gives NULL.

    A text could still close that list itself and go on.  As the first element
    of a plain list, such a text would end the list early and leave the second
    element out, so texts with a closing bracket are read that way too.
    """
    wrapped = F.concat(F.lit('{"only":['), F.col(value), F.lit('],"end":1}'))
    pair = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(',{"end":1}]')), "array<struct<end: int>>", options)
    stays_inside = ~F.col(value).contains("]") | (F.size(pair) == 2)
    return F.when(stays_inside, F.from_json(wrapped, f"struct<only: array<{schema}>, end: int>", options))


def only_object(wrapped: Column) -> Column:
    """The object inside a parse made by ``one_object``; NULL unless there is exactly one."""
    return F.when((F.size(wrapped["only"]) == 1) & (wrapped["end"] == 1), wrapped["only"][0])


def parse_body(messages: DataFrame, keep: tuple[str, ...], value: str = "msg_value") -> DataFrame:
    """Each message with its body parsed once into a struct column ``body``."""
    parsed = parsed_once(messages, keep, one_object(value, RAW_LOG_SCHEMA.simpleString(), JSON_OPTIONS))
    return parsed.select(*keep, only_object(F.col("body")).alias("body"))


def typed_fields(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The twelve typed log columns of a parsed body (time validated, NULL when invalid)."""
    body = F.col("body")
    cols = [iso_timestamp(body["timestamp"]).alias("timestamp")]
    cols += [body[name].alias(name) for name in RAW_LOG_COLUMNS[1:]]
    return parsed.select(*keep, *cols)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Every message with its parsed fields; rows without a valid time have NULL time."""
    return typed_fields(parse_body(messages, keep), keep)


def parse_json_logs(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Typed log rows of the messages that carry a valid event time.

    Works on a streaming DataFrame too; redelivered messages stay separate
    rows, as the topic holds them.
    """
    return parse_messages(messages, keep).where(F.col("timestamp").isNotNull())


def is_json_object(value: str) -> Column:
    """True when the text is one JSON object (single quotes allowed)."""
    return only_object(one_object(value, "map<string,string>", JSON_OPTIONS)).isNotNull()


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """The messages that parsing drops, each with a reason.

    ``not_object``: the body is NULL, blank, not JSON, or JSON that is not an
    object.  ``bad_time``: an object whose time is missing, NULL, a number or
    not ISO-8601.  Kept and quarantined messages together cover every
    message exactly once, because both follow the same time test.
    """
    columns = ("msg_offset", "msg_partition", "msg_key", "msg_value", "broker_ts")
    parsed = parse_body(messages, columns)
    bad = parsed.where(iso_timestamp(F.col("body.timestamp")).isNull())
    reason = F.when(is_json_object("msg_value"), "bad_time").otherwise("not_object")
    return bad.select(*columns, reason.alias("reason"))
