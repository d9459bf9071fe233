"""Create, update and soft-delete changes to the dimension tables, with uniqueness checks.

A change is ``change_id, at, op, id`` plus the fields it sets. Whether a
create may take a SKU (or e-mail) depends on earlier changes to rows with the
same value, so changes are replayed in time order per unique value as an
ordered fold; the current rows seed each fold's state. Updates and deletes
name a row by id and are routed to the fold of that row's unique value.
Tables without a unique field are replayed per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.functions.fold import ordered_fold
from cargoscope.functions.graph import connected_groups

CARRIER_TYPES = ("ground", "air", "sea", "rail", "express")

# Per table: the field that must be unique among live rows (and cannot change),
# and whether rows can be soft-deleted.
RULES = {
    "product": {"unique": "sku", "deletable": True},
    "users": {"unique": "email", "deletable": True},
    "warehouse": {"unique": None, "deletable": False},
    "carrier": {"unique": None, "deletable": False},
}

OUTCOME_SCHEMA = T.StructType([
    T.StructField("change_id", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType())])


def _field_checks(table: str, changes: DataFrame):
    """Reasons that need no state: carrier type and cost, a changed unique field."""
    reason = F.lit(None).cast("string")
    cols = set(changes.columns)
    if table == "carrier":
        if "type" in cols:
            reason = F.when(F.col("type").isNotNull() & ~F.col("type").isin(*CARRIER_TYPES), "bad_type")
        if "cost_per_km" in cols:
            reason = F.coalesce(reason, F.when(F.col("cost_per_km") <= 0, "bad_cost"))
    if table == "product" and "unit_price" in cols:
        reason = F.coalesce(reason, F.when(F.col("unit_price") <= 0, "bad_price"))
    return reason


def apply_dimension_changes(table: str, current: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome per change: accepted, or ``not_found``, ``duplicate_id``, ``duplicate_<field>``,
    ``immutable_<field>``, ``not_deletable`` or a field check (``bad_type``, ``bad_cost``,
    ``bad_price``)."""
    rule = RULES[table]
    u = rule["unique"]
    deleted = F.col("deleted_at").isNotNull() if "deleted_at" in current.columns else F.lit(False)
    cur = current.select(F.col("id"), (F.col(u) if u else F.col("id")).alias("uval"), (~deleted).alias("live"))
    ch = changes.withColumn("check", _field_checks(table, changes))
    if u:
        # Updates and deletes belong to the fold of the row's value: stored rows first, then creates.
        # A stored row's value wins over a create's; min() keeps the pick deterministic.
        known = cur.groupBy("id").agg(F.min("uval").alias("_ku"), F.lit(0).alias("_src")).unionByName(
            changes.filter(F.col("op") == "create").groupBy("id").agg(F.min(u).alias("_ku"), F.lit(1).alias("_src")))
        known = known.groupBy("id").agg(F.min_by("_ku", F.struct(F.col("_ku").isNull(), "_src")).alias("_ku"))
        ch = ch.join(known, "id", "left").withColumn(
            "uval", F.when(F.col("op") == "create", F.col(u)).otherwise(F.col("_ku")))
        ch = ch.withColumn("check", F.coalesce(
            "check", F.when((F.col("op") == "update") & F.col(u).isNotNull() & (F.col(u) != F.col("_ku")),
                             f"immutable_{u}")))
    else:
        ch = ch.withColumn("uval", F.col("id"))
    seeds = cur.select("uval", F.lit(0).alias("seq"), F.lit(None).cast("timestamp").alias("at"),
                       F.lit(None).cast("string").alias("change_id"), F.lit("seed").alias("op"), "id",
                       "live", F.lit(None).cast("string").alias("check"))
    rows = seeds.unionByName(ch.select("uval", F.lit(1).alias("seq"), "at", "change_id", "op", "id",
                                       F.lit(None).cast("boolean").alias("live"), "check"))
    deletable = rule["deletable"]
    dup = f"duplicate_{u}" if u else "duplicate_id"

    def step(state, row):
        if row.op == "seed":
            state[row.id] = bool(row.live)
            return state, None
        reason = row.check if isinstance(row.check, str) else None
        live = state.get(row.id)
        if reason is None:
            if row.op == "create":
                if live is not None:
                    reason = "duplicate_id"
                elif u and any(state.values()):
                    reason = dup
            elif row.op in ("update", "delete"):
                if not live:
                    reason = "not_found"
                elif row.op == "delete" and not deletable:
                    reason = "not_deletable"
            else:
                reason = "bad_op"
        if reason is None:
            state[row.id] = row.op != "delete"
        return state, {"change_id": row.change_id, "op": row.op, "id": row.id,
                       "accepted": reason is None, "reason": reason}

    return ordered_fold(rows, ["uval"], ["seq", "at", "change_id"], lambda row: {}, step, OUTCOME_SCHEMA)


def changed_snapshot(current: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The table after the accepted changes: new rows, updated fields, soft deletes.

    Each field takes the latest accepted non-NULL value, so updates combine
    by aggregation.
    """
    ok = changes.join(outcomes.filter("accepted").select("change_id"), "change_id", "left_semi")
    fields = [c for c in current.columns if c in changes.columns and c not in ("id",)]
    latest = ok.groupBy("id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("at", "change_id"))).alias(f"_{c}")
          for c in fields],
        F.max(F.when(F.col("op") == "delete", F.col("at"))).alias("_deleted_at"))
    created = ok.filter(F.col("op") == "create").select("id").distinct()
    base = current.unionByName(
        created.join(current.select("id"), "id", "left_anti")
        .select(*[F.col("id") if c == "id" else F.lit(None).cast(current.schema[c].dataType).alias(c)
                  for c in current.columns]))
    j = base.join(latest, "id", "left")
    out = []
    for c in current.columns:
        if c in fields:
            out.append(F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c))
        elif c == "deleted_at":
            out.append(F.coalesce(F.col("_deleted_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def replay_catalogue(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Product changes applied in time order: each with its fields and ``reason``, null if it took effect.

    Whether a product can be created depends on earlier products with its id
    and with its SKU, which in turn may depend on others. Products and changes
    that share ids or SKUs, also through others, are therefore replayed
    together, and all such groups side by side. Reasons are ``bad_op``,
    ``bad_price``, ``missing_field``, ``duplicate_id``, ``duplicate_sku`` and
    ``not_found``.
    """
    blank = (F.coalesce("sku", F.lit("")) == "") | (F.coalesce("name", F.lit("")) == "")
    check = F.when(~F.col("op").isin("create", "update", "delete") | F.col("op").isNull(), "bad_op").when(F.col("unit_price") <= 0, "bad_price").when(
        (F.col("op") == "create") & (blank | F.col("id").isNull()), "missing_field")
    present = products.groupBy("id").agg(F.min_by(F.struct("sku", "deleted_at"), F.struct(F.col("deleted_at").isNotNull(), "sku")).alias("p"))
    fields = ["name", "category", "unit_price"]
    seeds = present.select("id", "p.sku", F.when(F.col("p.deleted_at").isNull(), "live").otherwise("gone").alias("op"))
    rows = changes.withColumn("reason", check).withColumn("seq", F.lit(1)).unionByName(seeds.withColumn("seq", F.lit(0)), allowMissingColumns=True)
    node = F.concat(F.lit("i"), "id")
    creating = F.col("op").isin("live", "gone", "create") & F.col("reason").isNull()
    groups = connected_groups(rows.filter(creating).select(node.alias("a"), F.concat(F.lit("s"), "sku").alias("b")))
    rows = rows.withColumn("node", F.coalesce(node, F.lit(""))).join(groups, "node", "left").withColumn("group", F.coalesce("smallest", "node")).select(
        "group", "seq", "at", "change_id", "op", "id", "sku", *fields, "reason")

    names = ["change_id", "at", "op", "id", "sku", *fields]

    def step(state, row):
        live, skus = state["live"], state["skus"]
        if row.seq == 0:
            live[row.id] = row.sku if row.op == "live" else None
            if row.op == "live":
                skus[row.sku] = skus.get(row.sku, 0) + 1
            return state, None
        reason = row.reason if isinstance(row.reason, str) else None
        if reason is None and row.op == "create":
            reason = "duplicate_id" if row.id in live else "duplicate_sku" if skus.get(row.sku) else None
            if reason is None:
                live[row.id], skus[row.sku] = row.sku, 1
        elif reason is None and live.get(row.id) is None:
            reason = "not_found"
        elif reason is None and row.op == "delete":
            skus[live[row.id]] -= 1
            live[row.id] = None
        return state, {**{c: getattr(row, c) for c in names}, "reason": reason}

    schema = T.StructType([*[rows.schema[c] for c in names], T.StructField("reason", T.StringType())])
    return ordered_fold(rows, ["group"], ["seq", "at", "change_id"], lambda row: {"live": {}, "skus": {}}, step, schema)


def product_history(products: DataFrame, replayed: DataFrame) -> DataFrame:
    """Every version of each product with the time it was valid, from ``replay_catalogue``'s changes.

    An update sets the fields that it gives. ``valid_from`` is null for the
    first version of a stored product, ``valid_to`` while a version holds.
    Changes that alter nothing start no version, and versions that would last
    no time are left out.
    """
    fields = ["sku", "name", "category", "unit_price"]
    stored_rows = products.groupBy("id").agg(F.min_by(F.struct(*fields, "deleted_at"), F.struct(F.col("deleted_at").isNotNull(), *fields)).alias("p"))
    none = F.lit(None)
    first = stored_rows.select("id", none.cast("timestamp").alias("at"), none.cast("string").alias("change_id"), F.lit("create").alias("op"), *[f"p.{c}" for c in fields])
    ended = stored_rows.filter("p.deleted_at is not null").select("id", F.col("p.deleted_at").alias("at"), none.cast("string").alias("change_id"), F.lit("delete").alias("op"))
    given = replayed.filter("reason is null").select("id", "at", "change_id", "op", F.when(F.col("op") == "create", F.col("sku")).alias("sku"),
                                                     *[F.when(F.col("op") != "delete", F.col(c)).alias(c) for c in fields[1:]])
    steps = first.unionByName(ended, allowMissingColumns=True).unionByName(given)
    order = Window.partitionBy("id").orderBy("at", "change_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(*[F.last(c, True).over(upto).alias(c) for c in fields], (F.col("op") == "delete").alias("gone"))
    states = steps.select("id", "at", "change_id", state.alias("state"), F.row_number().over(order).alias("n"), F.lead("at").over(order).alias("next"),
                          F.count(F.lit(1)).over(Window.partitionBy("id")).alias("all"))
    lasting = states.filter((F.col("n") == F.col("all")) | ~F.col("at").eqNullSafe(F.col("next")))
    in_time = Window.partitionBy("id").orderBy("n")
    begun = lasting.withColumn("before", F.lag("state").over(in_time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    spans = begun.withColumn("valid_to", F.lead("at").over(in_time)).filter("not state.gone")
    return spans.select(F.col("id").alias("product_id"), F.row_number().over(in_time).alias("version"), F.col("at").alias("valid_from"), "valid_to", "state.sku", "state.name", "state.category",
                        "state.unit_price")
