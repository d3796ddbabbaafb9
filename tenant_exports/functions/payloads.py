"""Reading the JSON event payloads of the three functions.

Payloads are parsed into Spark's VARIANT type with ``try_parse_json``: an
invalid payload gives NULL instead of failing the job, and each member is
read with ``try_variant_get``, so a member of an unexpected type gives NULL
without invalidating the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name used when an export request names none.
DEFAULT_CSV_FILE_NAME = "output.csv"

# Text used when an alarm envelope carries no message.
NO_MESSAGE = "None"


def json_object(payload: Column) -> Column:
    """The payload as a VARIANT when it is exactly one JSON object, else NULL.

    The parser stops at the end of the first value, so the payload must also
    be the only element of a list and the only member of an object: text
    or brackets after the object fail one of the two.
    """
    element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    inside = F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}")))
    return F.when(payload.rlike(r"^[ \t\r\n]*\{") & (F.size(element) == 1) & inside.isNotNull(), F.try_parse_json(payload))


def member(obj: Column, path: str, type_name: str = "string") -> Column:
    """Member at JSON ``path`` (e.g. ``$.a.b``) cast to ``type_name``; NULL when absent or null."""
    return F.try_variant_get(obj, path, type_name)


def export_request(payload: Column) -> dict[str, Column]:
    """Tenant, file name and destination of an export request payload.

    ``csv_file_name`` falls back to ``output.csv`` when absent, null or
    empty; everything is NULL when the payload is not a JSON object.
    """
    obj = json_object(payload)
    tenant = member(obj, "$.tenant")
    name = member(obj, "$.csv_file_name")
    csv_file_name = F.when(obj.isNotNull(),
                           F.coalesce(F.when(name != F.lit(""), name), F.lit(DEFAULT_CSV_FILE_NAME)))
    return {
        "valid_json": obj.isNotNull(),
        "tenant": tenant,
        "csv_file_name": csv_file_name,
        "dest": F.concat(tenant, F.lit("/"), csv_file_name),
    }


def records(payload: Column) -> Column:
    """The ``Records`` array of an event as ``array<variant>``; NULL when absent or not an array."""
    return member(json_object(payload), "$.Records", "array<variant>")


def alarm_message(payload: Column) -> Column:
    """``Records[0].Sns.Message`` of an alarm envelope, or ``None`` when there is none."""
    message = member(json_object(payload), "$.Records[0].Sns.Message")
    return F.coalesce(message, F.lit(NO_MESSAGE))
