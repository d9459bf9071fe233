"""Customer analytics: summaries, churn risk, category preferences, cohorts, profiles.

A customer is an exact ``customer_name``. One name may hold a large share of
all orders, so per-customer work is either a partial aggregation (which
combines map-side) or a window over (customer, hour): the order-gap sequence
is built per hour and stitched across hours per customer, so a hot customer's
orders are spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import (
    MICROS_PER_DAY, as_date, as_datetime, is_live, is_net_order, micros_between, utc_ts,
    whole_days_between, within_days)
from cargoscope.functions.frames import exact_median, top_per_group
from cargoscope.functions.graph import connected_groups
from cargoscope.operators.sales import DEC, net_lines

CUSTOMER = "customer_name"


def customer_summary(orders: DataFrame, window_start=None, window_end=None) -> DataFrame:
    """Per customer over net orders: history, totals and in-window activity.

    With a window, only customers with a net order in it are kept and
    ``new_in_window`` marks those whose first net order is on or after its start.
    """
    o = orders.filter(is_net_order())
    in_win = within_days("created_at", window_start, window_end)
    g = o.groupBy(CUSTOMER).agg(
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(DEC).alias("revenue"),
        F.count_if(in_win).alias("orders_in_window"),
        F.coalesce(F.sum(F.when(in_win, F.col("total_amount"))), F.lit(0)).cast(DEC)
        .alias("revenue_in_window"))
    g = g.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("order_count"))
    if window_start is not None or window_end is not None:
        g = g.filter(F.col("orders_in_window") > 0)
    start = utc_ts(as_date(window_start)) if window_start is not None else F.lit(None)
    return g.select(CUSTOMER, "first_order", "last_order", "order_count", "revenue",
                    "avg_order_value", "orders_in_window", "revenue_in_window",
                    F.coalesce(F.col("first_order") >= start, F.lit(False)).alias("new_in_window"))


def order_gaps(orders: DataFrame, key: str = CUSTOMER, ts: str = "created_at") -> DataFrame:
    """Gaps in fractional days between consecutive ``ts`` values per ``key``.

    Within an hour the gap comes from ``lag`` over (key, hour); the first
    order of each hour is linked to the last order of the key's previous
    active hour by a window over the per-hour summary, which has at most one
    row per key and hour.
    """
    d = orders.select(key, ts, F.date_trunc("hour", ts).alias("_day"))
    w_in = Window.partitionBy(key, "_day").orderBy(ts)
    inner = (d.withColumn("_prev", F.lag(ts).over(w_in))
             .filter(F.col("_prev").isNotNull())
             .select(key, micros_between("_prev", ts).alias("_m")))
    days = d.groupBy(key, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w_day = Window.partitionBy(key).orderBy("_day")
    across = (days.withColumn("_prev", F.lag("_last").over(w_day))
              .filter(F.col("_prev").isNotNull())
              .select(key, micros_between("_prev", "_first").alias("_m")))
    return inner.unionByName(across).select(
        key, (F.col("_m") / F.lit(float(MICROS_PER_DAY))).alias("gap_days"))


def customer_churn(orders: DataFrame, as_of, new_days: int = 90) -> DataFrame:
    """Churn risk per customer with a net order.

    ``median_gap_days`` is the interpolated median of the gaps between
    consecutive orders (0 without gaps); ``churn_risk_score`` is
    ``1 - exp(-days_since_last / median_gap_days / 2)`` clamped to [0, 1], and
    0 when the median gap is 0. The median is exact and never gathers one
    customer's gaps in one place (see ``exact_median``).
    """
    as_of_ts = utc_ts(as_datetime(as_of))
    o = orders.filter(is_net_order())
    base = o.groupBy(CUSTOMER).agg(
        F.sum("total_amount").cast(DEC).alias("lifetime_value"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg(F.col("total_amount").cast("double")).alias("aov"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"))
    med = exact_median(order_gaps(o), CUSTOMER, "gap_days", "median_gap_days")
    j = base.join(med, CUSTOMER, "left").withColumn(
        "median_gap_days", F.coalesce("median_gap_days", F.lit(0.0)))
    d = whole_days_between("last_order", as_of_ts)
    m = F.col("median_gap_days")
    raw = F.lit(1.0) - F.exp(-F.col("days_since_last") / m / F.lit(2.0))
    score = F.when(m == 0, F.lit(0.0)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))
    cutoff = utc_ts(as_datetime(as_of) - _dt.timedelta(days=new_days))
    return (j.withColumn("days_since_last", d)
            .withColumn("churn_risk_score", score)
            .withColumn("is_new", F.col("first_order") > cutoff)
            .select(CUSTOMER, "lifetime_value", "order_count", "aov", "first_order",
                    "last_order", "median_gap_days", "days_since_last", "churn_risk_score",
                    "is_new"))


def customer_top_categories(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            n: int = 5) -> DataFrame:
    """Each customer's ``n`` best product categories by revenue over net orders."""
    ln = net_lines(orders, lines, products, order_cols=(CUSTOMER,))
    g = ln.groupBy(CUSTOMER, "category").agg(
        F.sum("subtotal").cast(DEC).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"))
    return top_per_group(g, [CUSTOMER], [F.col("revenue").desc(), F.col("category").asc()], n)


def customer_cohorts(orders: DataFrame, window_start, window_end) -> DataFrame:
    """Split a window's net orders and revenue between new and returning customers."""
    s = customer_summary(orders, window_start, window_end)
    return s.groupBy("new_in_window").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders_in_window").cast("long").alias("orders_in_window"),
        F.sum("revenue_in_window").cast(DEC).alias("revenue_in_window"))


def inactive_customers(orders: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Customers whose newest net order is older than ``days`` before ``as_of``."""
    cutoff = utc_ts(as_datetime(as_of) - _dt.timedelta(days=days))
    g = orders.filter(is_net_order()).groupBy(CUSTOMER).agg(
        F.max("created_at").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(DEC).alias("revenue"))
    return (g.filter(F.col("last_order") < cutoff)
            .withColumn("days_inactive", whole_days_between("last_order",
                                                            utc_ts(as_datetime(as_of)))))


def customer_profiles(orders: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                      recent_n: int = 5, top_n: int = 5) -> DataFrame:
    """One nested row per customer with a net order.

    Churn figures, top categories, a status-to-count map and the latest
    orders; the map and the latest orders cover all live orders. Lists are cut
    by rank before they are collected.
    """
    churn = customer_churn(orders, as_of)
    cats = customer_top_categories(orders, lines, products, top_n)
    cats = cats.groupBy(CUSTOMER).agg(F.sort_array(F.collect_list(
        F.struct("rank", "category", "revenue", "units"))).alias("_c")).select(
        CUSTOMER, F.transform("_c", lambda x: F.struct(x["category"].alias("category"),
                                                       x["revenue"].alias("revenue"),
                                                       x["units"].alias("units")))
        .alias("top_categories"))
    live = orders.filter(is_live())
    status = (live.groupBy(CUSTOMER, "status").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(CUSTOMER).agg(F.map_from_entries(F.collect_list(F.struct("status", "n")))
                                     .alias("status_counts")))
    recent = top_per_group(live.select(CUSTOMER, "id", "status", "total_amount", "created_at"),
                           [CUSTOMER], [F.col("created_at").desc(), F.col("id").asc()], recent_n)
    recent = recent.groupBy(CUSTOMER).agg(F.sort_array(F.collect_list(
        F.struct("rank", "id", "status", "total_amount", "created_at"))).alias("_r")).select(
        CUSTOMER, F.transform("_r", lambda x: F.struct(
            x["id"].alias("id"), x["status"].alias("status"),
            x["total_amount"].alias("total_amount"), x["created_at"].alias("created_at")))
        .alias("recent_orders"))
    return (churn.join(cats, CUSTOMER, "left").join(status, CUSTOMER, "left")
            .join(recent, CUSTOMER, "left"))


def customer_accounts(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Which customer names belong to one account, and each account's net orders and revenue.

    Names share an account if their orders ship to the same e-mail address or
    phone, also through a chain of other names. An address needs ``@`` and ``.``,
    a phone a leading ``+`` and six characters. Deleted orders and shipments tie
    names too, but only net orders are totalled. The account goes by its
    smallest name.
    """
    email, phone = F.lower(F.trim("recipient.email")), F.trim("recipient.phone")
    known = F.array(F.when(email.contains("@") & email.contains("."), F.concat(F.lit("e"), email)),
                    F.when(phone.startswith("+") & (F.length(phone) >= 6), F.concat(F.lit("p"), phone)))
    contacts = shipments.select("order_id", F.explode(F.array_compact(known)).alias("b"))
    names = orders.filter("customer_name is not null")
    # Names start with a letter before those of contacts, so a group's smallest node is a name.
    links = names.select(F.col("id").alias("order_id"), F.concat(F.lit("a"), "customer_name").alias("a")).join(contacts, "order_id").select("a", "b").distinct()
    groups = connected_groups(links).filter("node like 'a%'").select(
        F.expr("substring(node, 2)").alias("customer_name"), F.expr("substring(smallest, 2)").alias("account"))
    net = is_net_order()
    totals = names.groupBy("customer_name").agg(F.count_if(net).alias("orders"), F.sum(F.when(net, F.col("total_amount"))).alias("revenue"))
    rows = totals.join(groups, "customer_name", "left").withColumn("account", F.coalesce("account", "customer_name"))
    accounts = rows.groupBy("account").agg(
        F.count(F.lit(1)).alias("account_names"), F.sum("orders").alias("account_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("account_revenue"))
    return rows.select("customer_name", "account").join(accounts, "account").select("customer_name", *accounts.columns)
