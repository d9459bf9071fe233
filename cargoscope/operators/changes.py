"""Set-based changes: validated intake, bulk status moves, reconciliation, shipment fixes.

Each job is ``(snapshot, commands) -> outcomes`` plus, where the change is
written, the new snapshot. Outcomes are one row per command with a stable
reason code; a rejected command leaves the snapshot alone. Checks that see
the snapshot before the batch are joins, not folds, so they run fully in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import blank, is_live, order_move_allowed
from cargoscope.functions.frames import attach_totals
from cargoscope.sources.tables import ADDRESS, ADDRESS_FIELDS

DEC = "decimal(22,2)"

# Customer names: 2-100 characters of Latin letters (A-Z, a-z, U+00C0-U+024F
# except U+00D7 and U+00F7), space, hyphen, apostrophe and period, starting with a letter.
NAME_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
NAME_PATTERN = f"^[{NAME_LETTER}][{NAME_LETTER} '.\\-]{{1,99}}\\z"


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: stored total, total recomputed from quantity x unit price, and whether it changes.

    An order without lines keeps its stored total.
    """
    per = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast(DEC).alias("_sum"),
        F.count(F.lit(1)).alias("line_count"))
    j = orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("old_total")).join(
        per, "order_id", "left")
    new = F.coalesce(F.col("_sum"), F.col("old_total").cast(DEC))
    return j.select("order_id", "old_total", new.alias("new_total"),
                    (F.col("old_total").cast(DEC) != new).alias("changed"),
                    F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"))


def reconciled_lines(lines: DataFrame) -> DataFrame:
    """The line table with ``subtotal = quantity * unit_price``."""
    return lines.withColumn("subtotal", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)"))


def reconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The order table with totals rewritten from its lines."""
    r = reconcile_order_totals(orders, lines).select(F.col("order_id").alias("id"), "new_total")
    return (orders.join(r, "id", "left")
            .withColumn("total_amount", F.coalesce(F.col("new_total"), F.col("total_amount"))
                        .cast("decimal(12,2)")).drop("new_total"))


def bulk_order_status(orders: DataFrame, ids: DataFrame, status: str,
                      note: str | None = None) -> DataFrame:
    """Move a batch of order ids to ``status``, each checked against the status before the batch.

    Outcomes: ``not_found`` (no live order), ``invalid_transition`` or
    ``success``. A non-blank note replaces ``cancel_reason`` on success.
    """
    live = orders.filter(is_live()).select(F.col("id").alias("order_id"),
                                           F.col("status").alias("previous_status"),
                                           "cancel_reason", F.lit(True).alias("_found"))
    j = ids.select("order_id").distinct().join(live, "order_id", "left")
    found = F.coalesce("_found", F.lit(False))
    ok = found & order_move_allowed("previous_status", F.lit(status))
    outcome = F.when(~found, "not_found").when(~ok, "invalid_transition").otherwise("success")
    use_note = note is not None and note.strip() != ""
    return j.select(
        "order_id", outcome.alias("outcome"), "previous_status",
        F.when(ok, F.lit(status)).otherwise(F.col("previous_status")).alias("new_status"),
        (F.when(ok, F.lit(note)).otherwise(F.col("cancel_reason")) if use_note
         else F.col("cancel_reason")).alias("cancel_reason"))


def apply_order_outcomes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The order snapshot with successful outcomes applied (status and cancel reason)."""
    ok = outcomes.filter(F.col("outcome") == "success").select(
        F.col("order_id").alias("id"), F.col("new_status").alias("_s"),
        F.col("cancel_reason").alias("_r"))
    j = orders.join(ok, "id", "left")
    hit = F.col("_s").isNotNull() & is_live()
    return j.select(*[F.when(hit, F.col("_s")).otherwise(F.col("status")).alias("status") if c == "status"
                      else F.when(hit, F.col("_r")).otherwise(F.col("cancel_reason")).alias("cancel_reason")
                      if c == "cancel_reason" else F.col(c) for c in orders.columns])


def audit_record(outcomes: DataFrame, action: str, entity_type: str, actor: str = "system",
                 ok_col: str = "outcome", ok_value: str = "success") -> DataFrame:
    """One audit row for a batch: counts and ``success``, ``partial`` or ``failed``.

    The ids stay in the outcome table; the record carries only counts, so it
    does not grow with the batch.
    """
    ok = F.col(ok_col) == ok_value
    agg = outcomes.agg(F.count_if(ok).alias("success_count"), F.count_if(~ok).alias("failure_count"))
    status = (F.when((F.col("success_count") > 0) & (F.col("failure_count") > 0), "partial")
              .when(F.col("success_count") == 0, "failed").otherwise("success"))
    return agg.select(F.lit(actor).alias("actor_email"), F.lit(action).alias("action"),
                      F.lit(entity_type).alias("entity_type"), status.alias("result_status"),
                      F.col("success_count").cast("int"), F.col("failure_count").cast("int"))


def order_intake(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each submitted order with its lines and accept or reject it whole.

    First failure wins: ``invalid_name``, ``no_items``, ``unknown_product``
    (a line's product is not a live product), ``invalid_item`` (blank name,
    quantity <= 0 or unit price <= 0). Accepted totals are the sum of
    quantity x unit price.
    """
    live_ids = products.filter(is_live()).select(F.col("id").alias("product_id")).distinct() \
        .withColumn("_known", F.lit(True))
    ln = lines.select("order_id", "product_id", "name", "quantity", "unit_price").join(
        live_ids, "product_id", "left")
    bad_item = blank("name") | (F.col("quantity") <= 0) | (F.col("unit_price") <= 0)
    per = ln.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.col("_known").isNull()).alias("_unknown"),
        F.count_if(bad_item).alias("_bad"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(DEC).alias("_total"))
    o = orders.select(F.col("id").alias("order_id"), "customer_name").join(per, "order_id", "left")
    n = F.coalesce("item_count", F.lit(0).cast("long"))
    name_ok = F.coalesce(F.col("customer_name").rlike(NAME_PATTERN), F.lit(False))
    reason = (F.when(~name_ok, "invalid_name").when(n == 0, "no_items")
              .when(F.col("_unknown") > 0, "unknown_product").when(F.col("_bad") > 0, "invalid_item"))
    out = o.select("order_id", reason.alias("reject_reason"), n.alias("item_count"), "_total")
    return out.select("order_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason",
                      "item_count",
                      F.when(F.col("reject_reason").isNull(), F.col("_total")).alias("total_amount"))


def accepted_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accepted submissions as new ``pending`` orders with their computed totals."""
    ok = outcomes.filter("accepted").select(F.col("order_id").alias("id"),
                                            F.col("total_amount").alias("_t"))
    return (orders.join(ok, "id", "inner")
            .withColumn("status", F.lit("pending"))
            .withColumn("total_amount", F.col("_t").cast("decimal(12,2)")).drop("_t"))


def accepted_items(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines of accepted submissions with ``subtotal = quantity * unit_price``."""
    ok = outcomes.filter("accepted").select("order_id")
    return reconciled_lines(lines.join(ok, "order_id", "left_semi"))


def rejected_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rejected submissions with their reason, for a quarantine table."""
    bad = outcomes.filter(~F.col("accepted")).select(F.col("order_id").alias("id"), "reject_reason")
    return orders.join(bad, "id", "inner")


DEFAULT_REASSIGN_STATUSES = ("created", "label_created", "awaiting_pickup", "picked_up",
                             "in_transit", "at_hub")


def busiest_carrier_move(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row: the carrier with most live shipments and the first other active carrier."""
    busiest = (shipments.filter(is_live()).groupBy("carrier_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.min_by("carrier_id", F.struct(-F.col("n"), F.col("carrier_id"))).alias("from_id")))
    active = carriers.filter(F.col("is_active")).select("id")
    return (attach_totals(active, busiest).filter(F.col("id") != F.col("from_id"))
            .groupBy("from_id").agg(F.min("id").alias("to_id")))


def reassign_carrier(shipments: DataFrame, from_to: DataFrame, statuses=DEFAULT_REASSIGN_STATUSES,
                     city: str | None = None) -> DataFrame:
    """Open live shipments of ``from_id`` moved to ``to_id`` (one-row ``from_to``)."""
    cond = is_live() & F.col("status").isin(*statuses)
    if city is not None:
        third = F.trim(F.split_part(F.col("address"), F.lit(","), F.lit(3)))
        cond = cond & (F.col("recipient.city").ilike(city) | third.ilike(city))
    s = shipments.filter(cond).select(F.col("id").alias("shipment_id"), "carrier_id", "status")
    j = s.join(F.broadcast(from_to), s["carrier_id"] == from_to["from_id"], "inner")
    return j.select("shipment_id", F.col("from_id").alias("from_carrier_id"),
                    F.col("to_id").alias("to_carrier_id"), "status")


def _part(i: int):
    return F.trim(F.split_part(F.col("address"), F.lit(","), F.lit(i)))


def backfill_shipments(shipments: DataFrame, orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Fill missing recipients from the address and the order's customer, senders from the warehouse.

    Only shipments with a missing recipient or sender are returned; present
    blocks are copied unchanged.
    """
    o = orders.groupBy(F.col("id").alias("order_id")).agg(F.min("customer_name").alias("_cust"))
    w = warehouses.groupBy(F.col("id").alias("warehouse_id")).agg(
        F.min("name").alias("_wname"), F.min("address").alias("_waddr"))
    s = (shipments.filter(F.col("recipient").isNull() | F.col("sender").isNull())
         .join(o, "order_id", "left").join(w, "warehouse_id", "left"))
    f1, f2, f3, f4 = (_part(i) for i in range(1, 5))
    street = F.when((f1 == "") & (f2 == ""), F.lit(None)).otherwise(F.concat(f1, F.lit(", "), f2))
    postcode = F.regexp_extract(f4, "[0-9]+", 0)
    values = {"full_name": F.coalesce("_cust", F.lit("Customer")), "street": street,
              "city": F.when(f3 == "", F.lit(None)).otherwise(f3), "country": f4,
              "postcode": F.when(postcode == "", F.lit(None)).otherwise(postcode)}
    null = F.lit(None).cast("string")
    filled_recipient = F.struct(*[values.get(f, null).alias(f) for f in ADDRESS_FIELDS])
    sender_values = {"company": F.col("_wname"), "street": F.col("_waddr")}
    filled_sender = F.struct(*[sender_values.get(f, null).alias(f) for f in ADDRESS_FIELDS])
    return s.select(F.col("id").alias("shipment_id"),
                    F.coalesce("recipient", filled_recipient).cast(ADDRESS).alias("recipient"),
                    F.coalesce("sender", filled_sender).cast(ADDRESS).alias("sender"))


def apply_delivery_attempts(attempts: DataFrame, shipments: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Number each shipment's attempts in time order and derive the status each leaves.

    Attempts 1 and 2 leave ``delivery_attempted``, the third
    ``returned_to_sender``; later ones are rejected, and attempts for unknown
    shipments are reported as such. The per-shipment window holds only that
    shipment's attempts.
    """
    known = shipments.select(F.col("id").alias("shipment_id")).distinct().withColumn("_k", F.lit(True))
    w = Window.partitionBy("shipment_id").orderBy("occurred_at", "id")
    a = attempts.withColumn("assigned_number", F.row_number().over(w)).join(known, "shipment_id", "left")
    n = F.col("assigned_number")
    outcome = (F.when(F.col("_k").isNull(), "unknown_shipment")
               .when(n > max_attempts, "rejected").otherwise("accepted"))
    status = (F.when(n.isin(*range(1, max_attempts)), "delivery_attempted")
              .when(n == max_attempts, "returned_to_sender"))
    return a.select(F.col("id").alias("attempt_id"), "shipment_id", "assigned_number",
                    outcome.alias("outcome"), status.alias("status_after"),
                    (F.col("attempt_number") != n).alias("number_mismatch"))


def shipments_after_attempts(shipments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The shipment snapshot with each shipment's last accepted attempt applied."""
    last = (outcomes.filter(F.col("outcome") == "accepted").groupBy("shipment_id")
            .agg(F.max_by("status_after", "assigned_number").alias("_st"),
                 F.max("assigned_number").alias("_n")))
    j = shipments.join(last.withColumnRenamed("shipment_id", "id"), "id", "left")
    return j.select(*[F.coalesce("_st", F.col("status")).alias("status") if c == "status"
                      else F.coalesce(F.col("_n").cast("int"), F.col("delivery_attempts"))
                      .alias("delivery_attempts") if c == "delivery_attempts" else F.col(c)
                      for c in shipments.columns])


PATCH_PARTIES = ("recipient", "sender")


def _patch_problem(col: str):
    """Reason a patch value is unacceptable, or NULL: phones need '+' and six characters,
    e-mails an '@' and a '.'; NULL keeps and '' clears, so both pass."""
    v = F.col(col)
    number = F.trim(v)
    bad_phone = (v != "") & ~(number.startswith("+") & (F.length(number) >= 6)) if col == "phone" else F.lit(False)
    bad_email = (v != "") & ~(v.contains("@") & v.contains(".")) if col == "email" else F.lit(False)
    return (F.when(F.coalesce(bad_phone, F.lit(False)), "invalid_phone")
            .when(F.coalesce(bad_email, F.lit(False)), "invalid_email"))


def patch_addresses(shipments: DataFrame, patches: DataFrame, party: str = "recipient"):
    """Field-wise patches of a shipment's recipient or sender block.

    ``patches`` has ``patch_id, shipment_id, at`` and any of the address
    fields. NULL keeps a field, ``''`` clears it. A patch with a bad phone or
    e-mail, or for a missing or deleted shipment, is rejected whole. Each
    field takes its latest accepted non-NULL value, so patches combine by
    aggregation, not by replay. Returns ``(outcomes, patched shipments)``.
    """
    if party not in PATCH_PARTIES:
        raise ValueError("party must be 'recipient' or 'sender'")
    fields = [f for f in ADDRESS_FIELDS if f in patches.columns]
    live = shipments.filter(is_live()).select(F.col("id").alias("shipment_id"), F.lit(True).alias("_live"))
    p = patches.join(live, "shipment_id", "left")
    reason = F.when(F.col("_live").isNull(), "not_found")
    for f in fields:
        reason = reason.when(_patch_problem(f).isNotNull(), _patch_problem(f))
    p = p.withColumn("reject_reason", reason)
    outcomes = p.select("patch_id", "shipment_id", "at", F.col("reject_reason").isNull().alias("accepted"),
                        "reject_reason")
    ok = p.filter(F.col("reject_reason").isNull())
    latest = ok.groupBy("shipment_id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.struct("at", "patch_id"))).alias(f"_{f}")
        for f in fields])
    s = shipments.join(latest.withColumnRenamed("shipment_id", "id"), "id", "left")
    block = F.col(party)
    merged = F.struct(*[
        (F.when(F.col(f"_{f}").isNull(), block[f])
         .when(F.col(f"_{f}") == "", F.lit(None).cast("string"))
         .otherwise(F.col(f"_{f}")) if f in fields else block[f]).alias(f)
        for f in ADDRESS_FIELDS])
    flags = [F.col(f"_{f}").isNotNull() for f in fields]
    touched = F.lit(False)
    for flag in flags:
        touched = touched | F.coalesce(flag, F.lit(False))
    patched = s.withColumn(party, F.when(touched, merged).otherwise(block)).select(*shipments.columns)
    return outcomes, patched


def patched_contacts(shipments: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``update_recipient`` and ``update_sender`` commands: their outcomes, and the shipments after the accepted ones."""
    outcomes = []
    for party in PATCH_PARTIES:
        patches = commands.filter(F.col("kind") == f"update_{party}").select(
            F.col("id").alias("patch_id"), "shipment_id", "at", *[F.col(f"contact.{f}").alias(f) for f in ADDRESS_FIELDS])
        verdicts, shipments = patch_addresses(shipments, patches, party)
        outcomes.append(verdicts.withColumn("party", F.lit(party)))
    return outcomes[0].unionByName(outcomes[1]), shipments


CARRIER_TYPES = ("ground", "air", "sea", "rail", "express")


def apply_reassignment(shipments: DataFrame, moved: DataFrame) -> DataFrame:
    """The shipment snapshot with moved shipments on their new carrier."""
    m = moved.select(F.col("shipment_id").alias("id"), F.col("to_carrier_id").alias("_to"))
    j = shipments.join(m, "id", "left")
    return j.select(*[F.coalesce("_to", F.col(c)).alias(c) if c == "carrier_id" else F.col(c)
                      for c in shipments.columns])


def apply_shipment_columns(shipments: DataFrame, updates: DataFrame, columns) -> DataFrame:
    """The shipment snapshot with ``columns`` replaced from ``updates`` (keyed by ``shipment_id``)."""
    u = updates.select(F.col("shipment_id").alias("id"), *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias("_hit"))
    j = shipments.join(u, "id", "left")
    return j.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns
                      else F.col(c) for c in shipments.columns])


def cut_text(text: Column, most_bytes: int = 500) -> Column:
    """Audit parameters: at most ``most_bytes`` of UTF-8, then a mark if anything was cut."""
    head = F.make_valid_utf8(F.substring(text.cast("binary"), 1, most_bytes).cast("string"))
    return F.when(F.octet_length(text) > most_bytes, F.concat(head, F.lit("...[cut]"))).otherwise(text)


def contact_changes(commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The accepted commands of ``patched_contacts`` with the fields each one gave, as JSON text."""
    done = outcomes.filter("accepted").select(F.col("patch_id").alias("id"), "party")
    return commands.join(done, "id").select("id", "shipment_id", "party", "at", "issued_by", F.to_json("contact").alias("fields"))


def contact_timeline(changed: DataFrame) -> DataFrame:
    """One tracking event per accepted correction."""
    null = F.lit(None).cast("string")
    return changed.select("id", "shipment_id", F.concat("party", F.lit("_updated")).alias("event_type"), null.alias("location_city"), null.alias("location_hub"),
                          null.alias("notes"), F.col("at").alias("occurred_at"), F.col("issued_by").alias("recorded_by"), F.col("fields").alias("payload"),
                          F.col("at").alias("created_at"))


def contact_audit(changed: DataFrame) -> DataFrame:
    """One audit record per accepted correction, with its shipment and the changed fields."""
    return changed.select("id", F.col("issued_by").alias("actor_user_id"), F.concat(F.lit("shipments.update_"), "party").alias("action"),
                          F.lit("shipment").alias("entity_type"), F.array("shipment_id").alias("entity_ids"), cut_text(F.col("fields")).alias("params_snip"),
                          F.lit("success").alias("result_status"), F.col("at").alias("created_at"))


def bulk_update_audit(log: DataFrame, orders: DataFrame, action: str = "orders.bulk_update_status", status: str = "shipped",
                      waiting: str = "processing", note: str = "Bulk dispatch") -> DataFrame:
    """The audit record of every logged bulk update, had it moved its orders from ``waiting`` to ``status``.

    Batches run in order of time, and an order moves once, so its first batch gets
    it: no batch needs to wait for another.
    """
    ids = F.array_distinct(F.array_compact(F.coalesce("entity_ids", F.array().cast("array<string>"))))
    batches = log.filter(F.col("action") == action).dropDuplicates(["id"]).select(F.col("id").alias("batch_id"), "created_at", ids.alias("ids"))
    open_orders = orders.filter(is_live() & (F.col("status") == waiting)).select(F.col("id").alias("order_id"))
    first = batches.select("batch_id", "created_at", F.explode("ids").alias("order_id")).join(open_orders, "order_id", "left_semi").groupBy("order_id").agg(
        F.min(F.struct("created_at", "batch_id")).alias("_b"))
    updated = first.groupBy(F.col("_b.batch_id").alias("batch_id")).agg(F.array_sort(F.collect_list("order_id")).alias("entity_ids"))
    done = batches.join(updated, "batch_id", "left").withColumn("entity_ids", F.coalesce("entity_ids", F.array().cast("array<string>")))
    success = F.size("entity_ids").cast("long")
    failure = F.size("ids").cast("long") - success
    result = F.when(success == 0, "failed").when(failure > 0, "partial").otherwise("success")
    params = F.to_json(F.struct(F.lit(status).alias("status"), F.lit(note).alias("note"), F.size("ids").alias("total")))
    return done.select("batch_id", "entity_ids", success.alias("success_count"), failure.alias("failure_count"), result.alias("result_status"),
                       cut_text(params).alias("params_snip"))
