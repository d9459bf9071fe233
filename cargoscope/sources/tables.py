"""Fixed schemas of the source tables and a reader that applies them.

Nothing is inferred: every table is read with its declared schema, so a file
that drifts fails loudly at the scan instead of silently changing a type.
Keys are UUID text, times are UTC timestamps, money is decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I, B = T.StringType(), T.TimestampType(), T.IntegerType(), T.BooleanType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Contact block of a shipment's recipient or sender; every field optional.
ADDRESS_FIELDS = ("full_name", "phone", "email", "company", "street", "city",
                  "region", "postcode", "country", "delivery_notes")
ADDRESS = T.StructType([T.StructField(f, S, True) for f in ADDRESS_FIELDS])

SCHEMAS: dict[str, T.StructType] = {
    "customer_order": _schema(
        ("id", S), ("customer_name", S), ("status", S), ("total_amount", MONEY),
        ("cancel_reason", S), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS)),
    "order_line": _schema(
        ("id", S), ("order_id", S), ("product_id", S), ("name", S), ("quantity", I),
        ("unit_price", MONEY), ("subtotal", MONEY)),
    "product": _schema(
        ("id", S), ("sku", S), ("name", S), ("description", S), ("category", S),
        ("unit_price", MONEY), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS)),
    "warehouse": _schema(
        ("id", S), ("name", S), ("address", S), ("is_active", B), ("created_at", TS),
        ("updated_at", TS)),
    "carrier": _schema(
        ("id", S), ("name", S), ("type", S), ("cost_per_km", T.DecimalType(10, 2)),
        ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "stock": _schema(
        ("id", S), ("product_id", S), ("warehouse_id", S), ("quantity", I), ("reserved", I),
        ("min_threshold", I), ("updated_at", TS)),
    "stock_movement": _schema(
        ("id", S), ("stock_id", S), ("product_id", S), ("warehouse_id", S), ("type", S),
        ("quantity", I), ("reference", S), ("created_at", TS)),
    "shipment": _schema(
        ("id", S), ("order_id", S), ("warehouse_id", S), ("carrier_id", S), ("status", S),
        ("tracking_number", S), ("address", S), ("recipient", ADDRESS), ("sender", ADDRESS),
        ("estimated_delivery_at", TS), ("delivered_at", TS), ("delivery_attempts", I),
        ("delivery_signature", S), ("delivery_photo_url", S), ("current_location_city", S),
        ("current_location_hub", S), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS)),
    "shipment_event": _schema(
        ("id", S), ("shipment_id", S), ("event_type", S), ("location_city", S),
        ("location_hub", S), ("notes", S), ("occurred_at", TS), ("recorded_by", S),
        ("payload", S), ("created_at", TS)),
    "delivery_attempt": _schema(
        ("id", S), ("shipment_id", S), ("attempt_number", I), ("reason", S), ("notes", S),
        ("next_attempt_at", TS), ("occurred_at", TS)),
    "bus_event": _schema(("subject", S), ("received_at", TS), ("body", S)),
    "action_log": _schema(
        ("id", S), ("actor_user_id", S), ("actor_email", S), ("actor_role", S),
        ("service_name", S), ("action", S), ("entity_type", S),
        ("entity_ids", T.ArrayType(S, True)), ("params_snip", S), ("result_status", S),
        ("success_count", I), ("failure_count", I), ("error_message", S), ("trace_id", S),
        ("created_at", TS)),
    "lane": _schema(("id", S), ("origin", S), ("destination", S), ("distance_km", T.DecimalType(10, 1))),
    "service_command": _schema(
        ("id", S), ("kind", S), ("shipment_id", S), ("notification_id", S), ("status", S),
        ("contact", ADDRESS), ("signature", S), ("photo_url", S), ("eta", TS), ("note", S),
        ("notification_type", S), ("in_app", B), ("email", B), ("sms", B), ("issued_by", S), ("at", TS)),
    "dimension_change": _schema(
        ("id", S), ("table_name", S), ("op", S), ("key", S),
        ("values", _schema(("sku", S), ("name", S), ("category", S), ("unit_price", MONEY), ("address", S), ("type", S),
                           ("cost_per_km", T.DecimalType(10, 2)), ("is_active", B), ("email", S), ("role", S),
                           ("min_threshold", I))), ("at", TS)),
    "span": _schema(
        ("id", S), ("trace_id", S), ("parent_id", S), ("name", S), ("start_time", TS),
        ("duration_ns", T.LongType()), ("attributes", S)),
    # Request / tool-call log: one row per call by a user (or session) at ts.
    "events": _schema(
        ("event_id", T.LongType()), ("ts", T.TimestampNTZType()), ("user_id", T.LongType()),
        ("event_type", S), ("value", T.DoubleType()), ("props", S)),
}


# Timestamp text in JSON and CSV tables: ISO-8601 with microseconds and offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, location: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read ``name`` from ``location`` (a folder of ``<name>.<fmt>``) with its schema.

    JSON and CSV tables carry nested blocks as JSON objects (JSON only) and
    timestamps as ISO-8601 text with microseconds.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    reader = spark.read.schema(SCHEMAS[name])
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return reader.parquet(path)
    reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, location: str, name: str, fmt: str = "parquet") -> None:
    """Write a table so that ``read_table`` reads it back exactly (new folder only)."""
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    w = df.write.mode("errorifexists")
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "json":
        w.option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)
    elif fmt == "csv":
        w.option("timestampFormat", TEXT_TIMESTAMP_FORMAT).option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy accessors for the tables stored under one folder."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location, fmt

    def __getattr__(self, name: str):
        if name in SCHEMAS:
            return lambda: read_table(self.spark, self.location, name, self.fmt)
        raise AttributeError(name)
