"""Event-bus envelopes: decoding, deduplication and the feeds built on them.

An envelope is the JSON text ``{id, type, source, timestamp, data}``.
Decoding parses it once into a variant, so every field check and payload
read is a JVM-side expression; invalid messages are kept with a reason
instead of being dropped. Delivery is at least once, so every downstream
feed first keeps one row per envelope id: the earliest by ``received_at``,
then the smallest body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import is_live
from cargoscope.functions.frames import attach_totals, probe_free, probe_unique, top_per_group

# The fifteen envelope types the bus carries.
EVENT_TYPES = (
    "order.created", "order.status_changed", "order.cancelled",
    "inventory.stock_changed", "inventory.low_stock",
    "logistics.shipment_created", "logistics.shipment_status_changed",
    "logistics.shipment_out_for_delivery", "logistics.shipment_delivered",
    "logistics.shipment_attempted", "logistics.shipment_returned",
    "logistics.shipment_redirected",
    "notification.created", "events.notifications.send", "analytics.aggregate_updated",
)
MILESTONES = ("out_for_delivery", "delivered", "attempted", "returned", "redirected")

# ISO-8601 date-time with seconds and a zone designator or numeric offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _as_string(v: Column) -> Column:
    """The text of a JSON string value; NULL for any other type or when absent."""
    return F.when(F.to_json(v).startswith('"'), F.variant_get(v, "$", "string"))


def decode_events(raw: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per raw message with the envelope fields and the first failed check, if any.

    Checks in order: ``not_json`` (not a JSON object), ``missing_field`` (id
    or type absent or empty), ``bad_timestamp`` (not an ISO-8601 date-time
    with zone or offset), ``bad_data`` (data absent or not an object),
    ``unknown_type``. ``data`` keeps the payload object as JSON text.
    ``with_body`` keeps the raw text as ``body`` (for quarantine and for
    choosing among repeats of one id).

    The body is parsed once; field types are told apart by the first
    character of each field's own (small) JSON text, which is much cheaper
    than deriving a schema for the whole envelope.
    """
    d = raw.select("subject", "received_at", "body", F.try_parse_json("body").alias("_v"))
    is_obj = F.col("_v").isNotNull() & F.ltrim("body").startswith("{")
    d = d.select("subject", "received_at", "body", is_obj.alias("_obj"),
                 *[_field(F.col("_v"), f"$.{f}").alias(f"_{f}")
                   for f in ("id", "type", "source", "timestamp", "data")])
    ts_text = _as_string(F.col("_timestamp"))
    data_text = F.to_json("_data")
    d = d.select("subject", "received_at", "body", "_obj",
                 F.when(F.col("_obj"), _as_string(F.col("_id"))).alias("event_id"),
                 F.when(F.col("_obj"), _as_string(F.col("_type"))).alias("event_type"),
                 F.when(F.col("_obj"), _as_string(F.col("_source"))).alias("source"),
                 F.when(F.col("_obj") & ts_text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(ts_text))
                 .alias("event_time"),
                 F.when(F.col("_obj") & data_text.startswith("{"), data_text).alias("data"))
    reason = (F.when(~F.col("_obj"), "not_json")
              .when(F.col("event_id").isNull() | (F.col("event_id") == "") | F.col("event_type").isNull()
                    | (F.col("event_type") == ""), "missing_field")
              .when(F.col("event_time").isNull(), "bad_timestamp")
              .when(F.col("data").isNull(), "bad_data")
              .when(~F.col("event_type").isin(*EVENT_TYPES), "unknown_type"))
    extra = ["body"] if with_body else []
    cols = [F.col(c) for c in ("subject", "received_at", "event_id", "event_type", "source",
                               "event_time", "data")]
    row = F.struct(*cols, reason.isNull().alias("valid"), reason.alias("reject_reason"),
                   *[F.col(c) for c in extra])
    # The decoded row comes out of a generator, so later filters on its fields
    # cannot be pushed below it and re-derive (re-parse) them per reference.
    return d.select(F.inline(F.array(row)))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Invalid messages with their reason and raw body, for a quarantine table."""
    return (decode_events(raw, with_body=True).filter(~F.col("valid"))
            .select("subject", "received_at", "reject_reason", "body"))


def unique_events(decoded: DataFrame, types=None) -> DataFrame:
    """Valid envelopes, one per id: the earliest by ``received_at``, then the smallest body.

    ``decoded`` comes from ``decode_events(raw, with_body=True)``. A grouped
    ``min_by`` keeps partial aggregation, so repeats of a hot id combine map-side.
    ``types`` keeps ids whose chosen envelope has one of these types.
    """
    v = decoded.filter(F.col("valid"))
    cols = [c for c in decoded.columns if c not in ("event_id", "body")]
    best = v.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", "body")).alias("_e"))
    best = best.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols])
    return best if types is None else best.filter(F.col("event_type").isin(*types))


def payload(path: str, type_: str = "string") -> Column:
    """A field of the decoded ``data`` payload, NULL when absent or of another type."""
    return F.try_variant_get(F.try_parse_json("data"), path, type_)


def _text_payload(path: str) -> Column:
    return _as_string(F.try_variant_get(F.try_parse_json("data"), path, "variant"))


# Metric and source of each bus subject that moves a live metric.
METRIC_SOURCES = {
    "order.created": ("revenue", "order.created"),
    "order.status_changed": ("orders", "order.status_changed"),
    "order.cancelled": ("orders", "order.cancelled"),
    "inventory.stock_changed": ("inventory", "stock_changed"),
    "inventory.low_stock": ("inventory", "low_stock"),
    "logistics.shipment_created": ("shipments", "shipment.created"),
    "logistics.shipment_status_changed": ("shipments", "shipment.status_changed"),
    "logistics.shipment_delivered": ("shipments", "shipment.delivered"),
    "logistics.shipment_attempted": ("shipments", "shipment.attempted"),
    "logistics.shipment_returned": ("shipments", "shipment.returned"),
}


def _lookup(mapping: dict, key: Column, pick) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(pick(v)))])
    return F.element_at(m, key)


def metric_change_feed(decoded: DataFrame) -> DataFrame:
    """One metric-change notice per envelope id of the ten metric-moving subjects."""
    return metric_changes_of(unique_events(decoded, METRIC_SOURCES))


def metric_changes_of(u: DataFrame) -> DataFrame:
    """Metric-change notices of envelopes already kept to one row per id (batch or stream)."""
    u = u.filter(F.col("event_type").isin(*METRIC_SOURCES))
    delta = F.when(F.col("event_type") == "order.created",
                   F.coalesce(payload("$.total_amount", "double"), F.lit(0.0))).otherwise(F.lit(0.0))
    return u.select("event_id",
                    _lookup(METRIC_SOURCES, F.col("event_type"), lambda v: v[0]).alias("metric"),
                    _lookup(METRIC_SOURCES, F.col("event_type"), lambda v: v[1]).alias("source"),
                    delta.alias("delta"), F.to_date("event_time").alias("date"))


# Inbox message type of each subject that notifies the system user.
NOTIFICATION_TYPES = {
    "order.created": "order_created",
    "order.status_changed": "order_updated",
    "order.cancelled": "order_cancelled",
    "inventory.low_stock": "low_stock",
    "logistics.shipment_created": "shipment_created",
    "logistics.shipment_status_changed": "shipment_updated",
    **{f"logistics.shipment_{m}": "shipment_updated" for m in MILESTONES},
}
SEND_TYPE = "events.notifications.send"


def event_notifications(decoded: DataFrame) -> DataFrame:
    """Typed inbox messages for order, stock and shipment events; send requests pass through."""
    return notifications_of(unique_events(decoded, [*NOTIFICATION_TYPES, SEND_TYPE]))


def notifications_of(u: DataFrame) -> DataFrame:
    """Inbox messages of envelopes already kept to one row per id (batch or stream)."""
    u = u.filter(F.col("event_type").isin(*NOTIFICATION_TYPES, SEND_TYPE))
    et = F.col("event_type")
    entity = (F.when(et.startswith("order."), _text_payload("$.order_id"))
              .when(et.startswith("inventory."), _text_payload("$.product_id"))
              .when(et.startswith("logistics."), _text_payload("$.shipment_id")))
    label = F.coalesce(entity, F.lit("unknown"))
    title = (F.when(et == "order.created", F.lit("New order"))
             .when(et == "order.status_changed", F.lit("Order updated"))
             .when(et == "order.cancelled", F.lit("Order cancelled"))
             .when(et == "inventory.low_stock", F.lit("Low stock"))
             .when(et == "logistics.shipment_created", F.lit("Shipment created"))
             .otherwise(F.lit("Shipment updated")))
    status_text = F.coalesce(_text_payload("$.new_status"), _text_payload("$.status"),
                             F.regexp_replace(et, "^logistics\\.shipment_", ""))
    message = (F.when(et == "order.created", F.concat(F.lit("Order "), label, F.lit(" was placed")))
               .when(et == "order.status_changed",
                     F.concat(F.lit("Order "), label, F.lit(" is now "), status_text))
               .when(et == "order.cancelled", F.concat(F.lit("Order "), label, F.lit(" was cancelled")))
               .when(et == "inventory.low_stock",
                     F.concat(F.lit("Product "), label, F.lit(" is below its stock threshold")))
               .when(et == "logistics.shipment_created",
                     F.concat(F.lit("Shipment "), label, F.lit(" was created")))
               .otherwise(F.concat(F.lit("Shipment "), label, F.lit(" is now "), status_text)))
    sent = et == SEND_TYPE
    rows = u.select(
        "event_id", F.when(sent, _text_payload("$.user_id")).otherwise("system").alias("user_id"),
        F.when(sent, _text_payload("$.type")).otherwise(_lookup(NOTIFICATION_TYPES, et, lambda v: v)).alias("type"),
        F.when(~sent, entity).alias("entity_id"),
        F.when(sent, _text_payload("$.title")).otherwise(title).alias("title"),
        F.when(sent, _text_payload("$.message")).otherwise(message).alias("message"),
        F.col("event_time").alias("created_at"))
    return rows.filter((F.col("user_id") != "") & (F.col("type") != ""))


def inbox_rows(messages: DataFrame) -> DataFrame:
    """Messages as inbox rows with status ``pending``."""
    return messages.select(F.col("event_id").alias("id"), "user_id", "type", "title", "message",
                           F.lit("pending").alias("status"), F.lit(None).cast("timestamp").alias("read_at"),
                           "created_at")


# Feed names of bus subjects; others keep the subject.
FEED_TYPES = {
    "order.status_changed": "order.updated",
    "logistics.shipment_created": "shipment.created",
    "logistics.shipment_status_changed": "shipment.updated",
    **{f"logistics.shipment_{m}": f"shipment.{m}" for m in MILESTONES},
    "inventory.stock_changed": "stock.changed",
    "inventory.low_stock": "stock.low",
    "notification.created": "notification.new",
    "analytics.aggregate_updated": "analytics.updated",
}
ROLES = ("admin", "operator", "analyst", "warehouse_manager", "logistics_manager")
SHARED_FEED = ("notification.created", "analytics.aggregate_updated")


def role_may_see(role: Column, subject: Column) -> Column:
    """Which roles see which subjects in the live feed."""
    shared = subject.isin(*SHARED_FEED)
    return (role.isin("admin", "operator")
            | ((role == "analyst") & shared)
            | ((role == "warehouse_manager")
               & (shared | subject.startswith("order.") | subject.startswith("inventory.")))
            | ((role == "logistics_manager") & (shared | subject.startswith("logistics.shipment_"))))


def role_feed(decoded: DataFrame) -> DataFrame:
    """Each envelope renamed to its feed type and fanned out to the roles allowed to see it."""
    return roles_of(unique_events(decoded))


def roles_of(u: DataFrame, *keep: str) -> DataFrame:
    """Feed rows of envelopes already kept to one row per id (batch or stream), with the columns in ``keep``."""
    et = F.col("event_type")
    roles = F.filter(F.array(*[F.lit(r) for r in ROLES]), lambda r: role_may_see(r, et))
    return u.select("event_id", F.explode(roles).alias("role"),
                    F.coalesce(_lookup(FEED_TYPES, et, lambda v: v), et).alias("feed_type"),
                    "event_time", *keep)


def newest_feed(feed: DataFrame, n: int = 50) -> DataFrame:
    """Each role's ``n`` newest feed rows by arrival, ``position`` 1 first; ``feed`` is ``roles_of(u, "received_at")``."""
    return top_per_group(feed, ["role"], [F.desc("received_at"), F.desc("event_id")], n, "position")


def live_sales_daily(decoded: DataFrame) -> DataFrame:
    """Gross orders and revenue per UTC day of ``order.created`` envelopes, each id once."""
    u = unique_events(decoded, ["order.created"])
    amount = F.coalesce(payload("$.total_amount", "decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    g = u.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum(amount).cast("decimal(22,2)").alias("total_revenue"))
    return g.withColumn("avg_order_size", F.round(F.col("total_revenue") / F.col("total_orders"), 2)
                        .cast("decimal(22,2)"))


STOCK_KEYS = ("product_id", "warehouse_id")


def reported_stock_levels(u: DataFrame) -> DataFrame:
    """The levels that each ``inventory.stock_changed`` envelope reports for its position, if it names one."""
    levels = [payload(f"$.{c}", "int").alias(c) for c in ("quantity", "reserved", "available")]
    rows = u.filter(F.col("event_type") == "inventory.stock_changed").select(
        *[payload(f"$.{k}").alias(k) for k in STOCK_KEYS], "event_id", F.struct(*levels, F.col("event_time").alias("changed_at")).alias("levels"))
    return rows.filter("product_id <> '' and warehouse_id <> ''")


def newest_stock_levels(u: DataFrame) -> DataFrame:
    """Each position's levels from its newest ``inventory.stock_changed`` envelope (batch or stream).

    Newest is by envelope time, then id, so the order of arrival doesn't matter.
    """
    newest = reported_stock_levels(u).groupBy(*STOCK_KEYS).agg(
        F.max_by("levels", F.struct("levels.changed_at", "event_id")).alias("levels"))
    return newest.select(*STOCK_KEYS, "levels.*")


def live_stock_levels(decoded: DataFrame) -> DataFrame:
    """Current levels of every stock position that the bus reported, each envelope id once."""
    return newest_stock_levels(unique_events(decoded, ["inventory.stock_changed"]))


LOGISTICS_COUNTED = ("logistics.shipment_created", "logistics.shipment_delivered",
                     "logistics.shipment_returned")


def live_logistics_daily(decoded: DataFrame) -> DataFrame:
    """Shipments created, delivered and returned per UTC day of the envelopes, each id once."""
    u = unique_events(decoded, LOGISTICS_COUNTED)
    return logistics_day_totals(u)


def logistics_day_totals(u: DataFrame) -> DataFrame:
    """Per UTC day: shipments created, delivered and returned, and the delivered share."""
    et = F.col("event_type")
    g = u.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_if(et == "logistics.shipment_created").alias("total_shipments"),
        F.count_if(et == "logistics.shipment_delivered").alias("delivered_count"),
        F.count_if(et == "logistics.shipment_returned").alias("failed_count"))
    return g.select("date", "total_shipments", "delivered_count", "failed_count",
                    F.lit(0.0).alias("avg_delivery_hours"),
                    F.when(F.col("total_shipments") == 0, F.lit(0.0)).otherwise(
                        F.round(F.lit(100.0) * F.col("delivered_count") / F.col("total_shipments"), 2))
                    .alias("on_time_rate"))


def confirmed_orders(decoded: DataFrame) -> DataFrame:
    """Orders confirmed on the bus, one row each with the first confirmation time."""
    u = unique_events(decoded, ["order.status_changed"])
    c = u.filter(_text_payload("$.new_status") == "confirmed").select(
        _text_payload("$.order_id").alias("order_id"), "event_time")
    return c.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("event_time").alias("confirmed_at"))


HEX6 = 16 ** 6


def create_shipments(requests: DataFrame, carriers: DataFrame) -> DataFrame:
    """New ``label_created`` shipments for requests (``request_id, order_id, carrier_id, at``).

    A named carrier must exist (else ``unknown_carrier``); a missing one is
    picked among active carriers by a hash of the order id (carriers numbered
    by id), and ``no_active_carrier`` when there is none. Accepted requests
    get a tracking number ``CO-<year>-<6 hex>``, unique per year by exact
    linear probing. Returns outcomes with the new shipment's columns.
    """
    known = carriers.select(F.col("id").alias("carrier_id"), F.lit(True).alias("_known"))
    active = carriers.filter(F.col("is_active")).select(F.col("id").alias("_pick")).distinct()
    numbered = active.withColumn("_idx", F.row_number().over(Window.orderBy("_pick")) - 1)
    n = active.agg(F.count(F.lit(1)).alias("_n"))
    r = attach_totals(requests.join(known, "carrier_id", "left"), n)
    r = r.withColumn("_idx", F.when(F.col("carrier_id").isNull() & (F.col("_n") > 0),
                                    F.pmod(F.xxhash64("order_id"), F.col("_n")).cast("int")))
    r = r.join(numbered, "_idx", "left").withColumn("carrier_id", F.coalesce("carrier_id", "_pick"))
    reason = (F.when(F.col("carrier_id").isNull(), "no_active_carrier")
              .when(F.col("_pick").isNull() & F.col("_known").isNull(), "unknown_carrier"))
    r = r.withColumn("reject_reason", reason)
    ok = r.filter(F.col("reject_reason").isNull()).select(
        "request_id", F.year("at").alias("_year"),
        F.conv(F.substring(F.md5("order_id"), 1, 6), 16, 10).cast("long").alias("_h"))
    ok = probe_unique(ok, "_year", "_h", "request_id", "_code", HEX6)
    code = F.lpad(F.upper(F.hex(F.col("_code"))), 6, "0")
    ok = ok.select("request_id", F.concat(F.lit("CO-"), F.col("_year").cast("string"), F.lit("-"), code)
                   .alias("tracking_number"))
    out = r.join(ok, "request_id", "left")
    accepted = F.col("reject_reason").isNull()
    return out.select("request_id", "order_id", accepted.alias("accepted"), "reject_reason",
                      F.when(accepted, F.col("carrier_id")).alias("carrier_id"),
                      F.when(accepted, F.lit("label_created")).alias("status"), "tracking_number", "at")


def auto_shipments(decoded: DataFrame, shipments: DataFrame, orders: DataFrame,
                   carriers: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """One new ``label_created`` shipment per order confirmed on the bus without a live shipment.

    The carrier is picked among active carriers by a hash of the order id
    (carriers numbered by id, a small fixed dimension). Tracking numbers are
    ``CO-<year>-<6 hex>``: the code starts from the first six hex digits of
    md5(order id) and a code already taken that year moves to the next free
    one (exact linear probing, see ``probe_unique``); the space holds about
    16.7 million codes per year. New shipments also keep clear of the
    ``tracking_number`` values in ``taken``, if given. Repeated confirmations
    and repeated envelopes change nothing.
    """
    todo = confirmed_orders(decoded).join(
        shipments.filter(is_live()).select("order_id"), "order_id", "left_anti")
    active = carriers.filter(F.col("is_active")).select(F.col("id").alias("carrier_id")).distinct()
    numbered = active.withColumn("_idx", F.row_number().over(Window.orderBy("carrier_id")) - 1)
    n = active.agg(F.count(F.lit(1)).alias("_n"))
    picked = (attach_totals(todo, n).filter(F.col("_n") > 0)
              .withColumn("_idx", F.pmod(F.xxhash64("order_id"), F.col("_n")).cast("int"))
              .join(numbered, "_idx", "inner"))
    s = picked.select("order_id", "carrier_id", F.year("confirmed_at").alias("_year"),
                      F.conv(F.substring(F.md5("order_id"), 1, 6), 16, 10).cast("long").alias("_h"))
    if taken is None:
        s = probe_unique(s, "_year", "_h", "order_id", "_code", HEX6)
    else:
        number = F.upper("tracking_number")
        used = taken.filter(number.rlike(r"^CO-\d{4}-[0-9A-F]{6}$")).select(
            F.substring(number, 4, 4).cast("int").alias("_year"), F.conv(F.substring(number, 9, 6), 16, 10).cast("long").alias("_h"))
        s = probe_free(s, used, "_year", "_h", "order_id", "_code", HEX6)
    code = F.lpad(F.upper(F.hex(F.col("_code"))), 6, "0")
    s = s.withColumn("tracking_number", F.concat(F.lit("CO-"), F.col("_year").cast("string"), F.lit("-"), code))
    names = orders.groupBy(F.col("id").alias("order_id")).agg(F.min("customer_name").alias("recipient_name"))
    return (s.join(names, "order_id", "left")
            .select("order_id", F.lit("label_created").alias("status"), "carrier_id", "tracking_number",
                    "recipient_name"))


def envelopes(df: DataFrame, subject: str, key_cols, data_cols, at: str, source: str) -> DataFrame:
    """Rows as bus messages ``(subject, received_at, body)`` with envelope ``{id, type, source,
    timestamp, data}``.

    The envelope id is derived from the subject and the row's key, so
    re-emitting the same change yields the same id and consumers drop it as
    a repeat.
    """
    key = F.concat_ws("|", F.lit(subject), *[F.col(c).cast("string") for c in key_cols])
    hexid = F.md5(key)
    eid = F.concat_ws("-", *[F.substring(hexid, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    ts = F.date_format(F.col(at), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.to_json(F.struct(eid.alias("id"), F.lit(subject).alias("type"), F.lit(source).alias("source"),
                              ts.alias("timestamp"), F.struct(*[F.col(c) for c in data_cols]).alias("data")))
    return df.select(F.lit(subject).alias("subject"), F.col(at).alias("received_at"), body.alias("body"))


def order_created_events(orders: DataFrame) -> DataFrame:
    """``order.created`` per accepted order (``id, customer_name, status, total_amount, item_count, created_at``)."""
    o = orders.select(F.col("id").alias("order_id"), "customer_name", "status",
                      F.col("total_amount").cast("double").alias("total_amount"), "item_count", "created_at")
    return envelopes(o, "order.created", ["order_id"],
                     ["order_id", "customer_name", "status", "total_amount", "item_count"], "created_at",
                     "order-service")


def low_stock_events(alerts: DataFrame) -> DataFrame:
    """``inventory.low_stock`` per alert (``movement_id, product_id, warehouse_id, available,
    min_threshold, at``)."""
    return envelopes(alerts, "inventory.low_stock", ["movement_id"],
                     ["product_id", "warehouse_id", "available", "min_threshold"], "at", "inventory-service")


def order_status_events(outcomes: DataFrame, at: str = "at") -> DataFrame:
    """``order.status_changed`` per successful status move (``order_id, previous_status, new_status``)."""
    ok = outcomes.filter((F.col("outcome") == "success") & (F.col("previous_status") != F.col("new_status")))
    return envelopes(ok, "order.status_changed", ["order_id", "new_status", at],
                     ["order_id", "previous_status", "new_status"], at, "order-service")


def stock_changes(replayed: DataFrame) -> DataFrame:
    """Every accepted stock command of ``ledger.replay_stock`` with the levels after it."""
    return replayed.filter("accepted").select(
        "movement_id", F.col("type").alias("operation"), "product_id", "warehouse_id",
        F.col("quantity_after").alias("quantity"), F.col("reserved_after").alias("reserved"),
        (F.col("quantity_after") - F.col("reserved_after")).alias("available"), F.col("at").alias("event_time"))


def stock_changed_events(changes: DataFrame) -> DataFrame:
    """``inventory.stock_changed`` for each row of ``stock_changes``."""
    return envelopes(changes, "inventory.stock_changed", ["movement_id"],
                     ["operation", "product_id", "warehouse_id", "quantity", "reserved", "available"], "event_time",
                     "inventory-service")


def shipment_created_events(new_shipments: DataFrame, at: str = "created_at") -> DataFrame:
    """``logistics.shipment_created`` per new shipment, keyed by its order."""
    return envelopes(new_shipments, "logistics.shipment_created", ["order_id"],
                     ["order_id", "carrier_id", "status", "tracking_number"], at, "logistics-service")


# Milestone event of each shipment status that has one.
STATUS_MILESTONES = {"out_for_delivery": "out_for_delivery", "delivered": "delivered", "delivery_attempted": "attempted",
                     "returned": "returned", "returned_to_sender": "returned", "redirected": "redirected"}


def implied_events(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Events that live orders and shipments must have caused: ``event_type``, ``entity_id``, ``event_time``."""
    milestone = _lookup(STATUS_MILESTONES, F.col("status"), lambda m: f"logistics.shipment_{m}")
    parts = []
    for rows, created, later in ((orders, "order.created", F.when(F.col("status") == "cancelled", "order.cancelled")),
                                 (shipments, "logistics.shipment_created", milestone)):
        both = F.array(F.struct(F.lit(created).alias("event_type"), F.col("created_at").alias("event_time")),
                       F.struct(later.alias("event_type"), F.col("updated_at").alias("event_time")))
        parts.append(rows.filter(is_live()).select(F.col("id").alias("entity_id"), F.explode(both).alias("e")))
    return parts[0].unionByName(parts[1]).select("e.event_type", "entity_id", "e.event_time").filter("event_type is not null")


def missing_events(decoded: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Implied events that no valid envelope on the bus carries."""
    entity = F.when(F.col("event_type").startswith("order."), _text_payload("$.order_id")).otherwise(_text_payload("$.shipment_id"))
    carried = decoded.filter("valid").select("event_type", entity.alias("entity_id")).distinct()
    return implied_events(orders, shipments).join(carried, ["event_type", "entity_id"], "left_anti")


def republished(missing: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Missing events as bus messages with the payload of their subject."""
    o = orders.select(F.col("id").alias("entity_id"), F.col("id").alias("order_id"), "customer_name", "status", F.col("total_amount").cast("double").alias("total_amount"),
                      F.col("cancel_reason").alias("reason"))
    s = shipments.select(F.col("id").alias("entity_id"), F.col("id").alias("shipment_id"), "order_id", "carrier_id", "status", "tracking_number")
    of_orders, of_shipments = missing.join(o, "entity_id"), missing.join(s, "entity_id")
    out = None
    for kind in ("order.created", "order.cancelled", "logistics.shipment_created", *[f"logistics.shipment_{m}" for m in MILESTONES]):
        rows, data, source = ((of_orders, ["order_id", "customer_name", "status", "total_amount", "reason"], "order-service") if kind.startswith("order.") else
                              (of_shipments, ["shipment_id", "order_id", "carrier_id", "status", "tracking_number"], "logistics-service"))
        part = envelopes(rows.filter(F.col("event_type") == kind), kind, ["entity_id"], data, "event_time", source)
        out = part if out is None else out.unionByName(part)
    return out
