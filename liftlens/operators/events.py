"""Landed impression events: payload validation and per-event deduplication.

Payloads are parsed once into a VARIANT, which keeps each value's JSON type,
so a cost sent as a JSON string is told apart from a number.  A delivery is
valid when it is a JSON object whose ``event_id``, ``date_time`` and
``mock_ip_address`` are non-NULL strings, ``date_time`` is valid log time
text, and every other known field is absent, null or of its type.  Unknown
fields (``v``, ``device_type``) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.functions.timetext import parse_log_time
from liftlens.operators.joins import compute_once

REQUIRED = ["event_id", "date_time", "mock_ip_address"]
# JSON types accepted for each known payload field
FIELD_TYPES = {
    "event_id": "string",
    "ad_campaign_id": "bigint",
    "ad_campaign_name": "string",
    "date_time": "string",
    "mock_ip_address": "string",
    "ad_cost": "bigint",
    "is_imp": "boolean",
    "ad_started": "boolean",
    "ad_completed": "boolean",
}
_VARIANT_TYPES = {
    "string": ["STRING"],
    "bigint": ["TINYINT", "SMALLINT", "INT", "BIGINT"],
    "boolean": ["BOOLEAN"],
}
IMPRESSION_FIELDS = ["ad_campaign_id", "ad_campaign_name", "date_time", "mock_ip_address", "ad_cost",
                     "is_imp", "ad_started", "ad_completed"]
REASONS = ["null_payload", "bad_json", "missing_field", "bad_type", "bad_time"]


# Each known field is read as a VARIANT, which keeps its JSON type; text that
# is not a JSON object lands in the corrupt-record column.
_PAYLOAD_SCHEMA = ", ".join(f"`{n}` variant" for n in FIELD_TYPES) + ", `_corrupt` string"
_STRICT = {"allowSingleQuotes": "false"}


def classify_events(events: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and the typed payload fields to each delivery.

    The payload is parsed once per row into a struct of per-field variants.
    """
    parsed = compute_once(
        events, "_s", F.from_json("payload", _PAYLOAD_SCHEMA, _STRICT | {"columnNameOfCorruptRecord": "_corrupt"}))
    # the parser stops at the end of the object; as a list, text that follows it is an error or a second element
    alone = F.size(F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<variant>", _STRICT)) == 1
    parsed = compute_once(parsed, "_t", F.struct(*[F.schema_of_variant(F.col(f"_s.{n}")).alias(n)
                                                  for n in FIELD_TYPES]))
    types = {n: F.col(f"_t.{n}") for n in FIELD_TYPES}
    missing = None
    for n in REQUIRED:
        m = types[n].isNull() | (types[n] == "VOID")
        missing = m if missing is None else missing | m
    bad_type = None
    for n, t in FIELD_TYPES.items():
        b = types[n].isNotNull() & (types[n] != "VOID") & ~types[n].isin(_VARIANT_TYPES[t])
        bad_type = b if bad_type is None else bad_type | b
    date_text = F.try_variant_get(F.col("_s.date_time"), "$", "string")
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col("_s").isNull() | F.col("_s._corrupt").isNotNull() | ~F.coalesce(alone, F.lit(False)), "bad_json")
        .when(missing, "missing_field")
        .when(bad_type, "bad_type")
        .when(parse_log_time(date_text).isNull(), "bad_time")
    )
    return compute_once(parsed, "reason", reason).drop("_t").select(
        *events.columns,
        "reason",
        *[F.try_variant_get(F.col(f"_s.{n}"), "$", t).alias(n) for n, t in FIELD_TYPES.items()],
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Every delivery that cannot become an impression row, with the first failing reason."""
    return classify_events(events).where(F.col("reason").isNotNull()).select(
        "delivery_id", "received_at", "payload", "reason")


def valid_events(events: DataFrame) -> DataFrame:
    return classify_events(events).where(F.col("reason").isNull()).select(
        "event_id", *IMPRESSION_FIELDS, "received_at", "delivery_id")


INGESTED_COLUMNS = ["event_id", *IMPRESSION_FIELDS, "received_at"]


def earliest_delivery(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest valid delivery (received_at, then delivery_id).

    A partial ``min`` over a struct led by the ordering keys, so redelivery
    bursts of one event never gather in one task before reduction.
    """
    best = F.min(F.struct("received_at", "delivery_id", *IMPRESSION_FIELDS)).alias("b")
    return valid.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"b.{c}").alias(c) for c in [*IMPRESSION_FIELDS, "received_at", "delivery_id"]])
