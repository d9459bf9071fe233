"""Daily series, forecasts (linear trend, rolling mean, Holt) and backtests.

Every function takes series keys ``by`` so one job forecasts every product
or carrier at once. A series is long-format ``(*by, date, value)`` and is
zero-filled over one calendar, so its points are consecutive days. Linear
and rolling forecasts are grouped aggregates and windows; Holt's recurrence
runs as a higher-order ``aggregate`` over each series' own point array,
whose length is the history length (a parameter), not the data size.

Forecast rows are ``(*by, date, value, confidence_low, confidence_high)``;
the band is 1.5 population standard deviations of the in-sample residuals,
or 0 with fewer than two residuals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import as_date, is_live, is_net_order

BAND_SIGMAS = 1.5


def history_window(as_of, history_days: int = 30) -> tuple[_dt.date, _dt.date]:
    """The ``history_days + 1`` dates ending at ``as_of``'s date."""
    end = as_date(as_of)
    return end - _dt.timedelta(days=history_days), end


def zero_fill(daily: DataFrame, start, end, by=(), value: str = "value",
              keys: DataFrame | None = None) -> DataFrame:
    """Every date of ``start .. end`` for every key, with 0 where ``daily`` has no row.

    ``observed`` marks dates present in ``daily``.
    """
    cal = F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))
    if by:
        k = keys if keys is not None else daily.select(*by).distinct()
        grid = k.select(*by, F.explode(cal).alias("date"))
    else:
        grid = daily.sparkSession.range(1).select(F.explode(cal).alias("date"))
    d = daily.withColumn("_seen", F.lit(True))
    j = grid.join(d, [*by, "date"], "left")
    zero = F.lit(0).cast(daily.schema[value].dataType)
    return j.select(*by, "date", F.coalesce(F.col(value), zero).alias("value"),
                    F.coalesce("_seen", F.lit(False)).alias("observed"))


def revenue_series(orders: DataFrame, as_of, history_days: int = 30) -> DataFrame:
    """Zero-filled daily net-order revenue over the history window."""
    start, end = history_window(as_of, history_days)
    o = orders.filter(is_net_order() & (F.to_date("created_at") >= F.lit(start))
                      & (F.to_date("created_at") <= F.lit(end)))
    daily = o.groupBy(F.to_date("created_at").alias("date")).agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("value"))
    return zero_fill(daily, start, end)


def volume_series(orders: DataFrame, shipments: DataFrame, as_of, history_days: int = 30, min_observed: int = 3) -> DataFrame:
    """Zero-filled daily counts of net orders and live shipments, as metrics ``order_count`` and ``shipment_count``.

    A metric seen on fewer than ``min_observed`` dates is left out.
    """
    start, end = history_window(as_of, history_days)
    day = F.to_date("created_at")
    counts = [df.filter(keep & day.between(F.lit(start), F.lit(end))).groupBy(F.lit(metric).alias("metric"), day.alias("date")).agg(
        F.count(F.lit(1)).alias("value")) for metric, df, keep in (("order_count", orders, is_net_order()), ("shipment_count", shipments, is_live()))]
    daily = counts[0].unionByName(counts[1])
    keys = daily.groupBy("metric").count().filter(F.col("count") >= min_observed).select("metric")
    return zero_fill(daily.join(keys, "metric", "left_semi"), start, end, ("metric",), keys=keys)


def product_units_series(orders: DataFrame, lines: DataFrame, as_of, history_days: int = 30,
                         min_observed: int = 3) -> DataFrame:
    """Zero-filled daily units per product for products sold on ``min_observed`` dates or more."""
    start, end = history_window(as_of, history_days)
    o = orders.filter(is_net_order() & (F.to_date("created_at") >= F.lit(start))
                      & (F.to_date("created_at") <= F.lit(end))).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("date"))
    daily = (lines.select("order_id", "product_id", "quantity").join(o, "order_id", "inner")
             .groupBy("product_id", "date").agg(F.sum("quantity").cast("long").alias("value")))
    keys = (daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("_d"))
            .filter(F.col("_d") >= min_observed).select("product_id"))
    return zero_fill(daily.join(keys, "product_id", "left_semi"), start, end, ("product_id",),
                     keys=keys)


def _indexed(series: DataFrame, by) -> DataFrame:
    """Add ``y`` (double) and ``i``, the day index from each series' first date."""
    w = Window.partitionBy(*by)
    return (series.withColumn("y", F.col("value").cast("double"))
            .withColumn("i", F.datediff("date", F.min("date").over(w))))


def _band(residuals: DataFrame, by, col: str = "r") -> DataFrame:
    g = residuals.groupBy(*by).agg(F.stddev_pop(col).alias("_sd"), F.count(col).alias("_nr"))
    return g.select(*by, F.when(F.col("_nr") >= 2, F.lit(BAND_SIGMAS) * F.col("_sd"))
                    .otherwise(F.lit(0.0)).alias("band"))


def _emit(params: DataFrame, by, horizon, point: Column, floor_zero: bool) -> DataFrame:
    """Explode ``h = 1 .. horizon`` per series and evaluate ``point`` (which may use ``h``).

    ``horizon`` is an int or the name of a per-series column.
    """
    hcol = F.lit(int(horizon)) if isinstance(horizon, int) else F.col(horizon).cast("int")
    steps = params.select("*", F.explode(F.sequence(F.lit(1), hcol)).alias("h"))
    value = F.greatest(point, F.lit(0.0)) if floor_zero else point
    out = steps.select(*by, F.date_add("last_date", F.col("h")).alias("date"),
                       value.alias("value"), F.coalesce("band", F.lit(0.0)).alias("band"))
    return out.select(*by, "date", "value",
                      F.greatest(F.col("value") - F.col("band"), F.lit(0.0)).alias("confidence_low"),
                      (F.col("value") + F.col("band")).alias("confidence_high"))


def _keyed(series: DataFrame, by):
    """Series keys to group by; a single unkeyed series gets a constant key."""
    if by:
        return series, list(by)
    return series.withColumn("_series", F.lit(0)), ["_series"]


def _unkeyed(df: DataFrame, by) -> DataFrame:
    return df if by else df.drop("_series")


def forecast_linear(series: DataFrame, horizon=14, by=()) -> DataFrame:
    """Least-squares trend on index 0..n-1; step h is ``intercept + slope * (n - 1 + h)``."""
    series, keys = _keyed(series, by)
    s = _indexed(series, keys)
    extra = [] if isinstance(horizon, int) else [F.max(horizon).alias(horizon)]
    fit = s.groupBy(*keys).agg(F.regr_slope("y", "i").alias("slope"),
                               F.regr_intercept("y", "i").alias("intercept"),
                               F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date"),
                               *extra)
    fit = fit.withColumn("slope", F.coalesce("slope", F.lit(0.0))).withColumn(
        "intercept", F.coalesce("intercept", F.lit(0.0)))
    res = s.join(fit.select(*keys, "slope", "intercept"), keys, "inner")
    band = _band(res.withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("i"))),
                 keys)
    params = fit.join(band, keys, "left")
    point = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("h"))
    return _unkeyed(_emit(params, keys, horizon, point, floor_zero=True), by)


def forecast_rolling(series: DataFrame, horizon=14, window: int = 7, by=()) -> DataFrame:
    """Flat mean of the last ``min(window, n)`` points.

    Residuals are each point from index ``window`` on minus the mean of the
    ``window`` points before it.
    """
    series, keys = _keyed(series, by)
    s = _indexed(series, keys)
    back = Window.partitionBy(*keys).orderBy("i").rowsBetween(-window, -1)
    s = s.withColumn("_prev", F.avg("y").over(back))
    band = _band(s.filter(F.col("i") >= window).withColumn("r", F.col("y") - F.col("_prev")), keys)
    last = Window.partitionBy(*keys).orderBy(F.col("i").desc())
    tail = s.withColumn("_k", F.row_number().over(last)).filter(F.col("_k") <= window)
    extra = [] if isinstance(horizon, int) else [F.max(horizon).alias(horizon)]
    mean = tail.groupBy(*keys).agg(F.avg("y").alias("mean"), F.max("date").alias("last_date"),
                                   *extra)
    params = mean.join(band, keys, "left")
    return _unkeyed(_emit(params, keys, horizon, F.col("mean"), floor_zero=False), by)


def forecast_holt(series: DataFrame, horizon=14, alpha: float = 0.3, beta: float = 0.2,
                  by=()) -> DataFrame:
    """Holt's linear trend: start ``l = y0``, ``b = y1 - y0``, then smooth from ``y1`` on.

    Residual ``y - (l + b)``; ``l' = alpha y + (1 - alpha)(l + b)``;
    ``b' = beta (l' - l) + (1 - beta) b``; step h is ``l + h b``.
    """
    series, keys = _keyed(series, by)
    keep = keys + ([] if isinstance(horizon, int) else [horizon])
    pts = series.groupBy(*keep).agg(
        F.sort_array(F.collect_list(F.struct("date", F.col("value").cast("double").alias("y"))))
        .alias("pts"), F.max("date").alias("last_date"))
    ys = F.transform("pts", lambda p: p["y"])
    pts = pts.withColumn("ys", ys).withColumn("n", F.size("ys"))
    y0 = F.element_at("ys", 1)
    b0 = F.when(F.col("n") >= 2, F.element_at("ys", 2) - y0).otherwise(F.lit(0.0))
    init = F.struct(y0.alias("l"), b0.alias("b"), F.array().cast("array<double>").alias("rs"))
    rest = F.when(F.col("n") >= 2, F.slice("ys", 2, F.col("n") - 1)).otherwise(
        F.array().cast("array<double>"))

    def step(acc, y):
        fit = acc["l"] + acc["b"]
        lvl = F.lit(alpha) * y + F.lit(1.0 - alpha) * fit
        return F.struct(lvl.alias("l"),
                        (F.lit(beta) * (lvl - acc["l"]) + F.lit(1.0 - beta) * acc["b"]).alias("b"),
                        F.concat(acc["rs"], F.array(y - fit)).alias("rs"))

    st = pts.withColumn("st", F.aggregate(rest, init, step))
    rs = F.col("st.rs")
    nr = F.size(rs)
    mean = F.aggregate(rs, F.lit(0.0), lambda a, x: a + x) / nr
    var = F.aggregate(rs, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / nr
    params = st.select(*keep, "last_date", F.col("st.l").alias("l"), F.col("st.b").alias("b"),
                       F.when(nr >= 2, F.lit(BAND_SIGMAS) * F.sqrt(var)).otherwise(F.lit(0.0))
                       .alias("band"))
    return _unkeyed(_emit(params, keys, horizon, F.col("l") + F.col("h") * F.col("b"),
                          floor_zero=True), by)


METHODS = {"linear": forecast_linear, "rolling": forecast_rolling, "holt": forecast_holt}


def backtest(series: DataFrame, methods=("linear", "rolling", "holt"), by=(),
             min_points: int = 14, train_share: float = 0.8) -> DataFrame:
    """Score each method on the last fifth of each series: MAPE over non-zero actuals.

    Trains on the first ``floor(0.8 n)`` points and forecasts the rest.
    ``backtested`` is false (and MAPE 0) with fewer than ``min_points`` points
    or when every held-out actual is zero. Confidence: high up to 15, medium
    up to 30, else low.
    """
    series, keys = _keyed(series, by)
    s = _indexed(series, keys)
    w = Window.partitionBy(*keys)
    s = s.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_k", F.floor(F.col("_n") * F.lit(train_share)).cast("int")).withColumn(
        "_hz", F.col("_n") - F.col("_k"))
    train = s.filter(F.col("i") < F.col("_k")).select(*keys, "date", "value", "_hz")
    hold = s.filter(F.col("i") >= F.col("_k")).select(*keys, "date", F.col("y").alias("actual"), "_n")
    parts = []
    for name in methods:
        fc = METHODS[name](train, horizon="_hz", by=keys)
        j = hold.join(fc.select(*keys, "date", F.col("value").alias("fc")), [*keys, "date"], "left")
        nz = F.col("actual") != 0
        g = j.groupBy(*keys).agg(
            F.avg(F.when(nz, F.abs(F.col("actual") - F.col("fc")) / F.abs(F.col("actual")) * 100))
            .alias("_mape"),
            F.count_if(nz).alias("_nz"), F.max("_n").alias("_n"))
        ok = (F.col("_n") >= min_points) & (F.col("_nz") > 0)
        parts.append(g.select(*keys, F.lit(name).alias("method"),
                              F.when(ok, F.col("_mape")).otherwise(F.lit(0.0)).alias("mape"),
                              ok.alias("backtested")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    conf = (F.when(F.col("mape") <= 15, "high").when(F.col("mape") <= 30, "medium")
            .otherwise("low"))
    return _unkeyed(out.select(*keys, "method", "mape", conf.alias("confidence"), "backtested"), by)


def forecast_auto(series: DataFrame, horizon=14, by=(), switch_above: float = 30.0) -> DataFrame:
    """Forecast with linear trend unless its backtest MAPE exceeds ``switch_above``.

    Then the backtested method with the lowest MAPE is used (ties keep the
    order linear, rolling, holt). Rows carry the ``method`` chosen per series.
    """
    series, keys = _keyed(series, by)
    order = F.create_map(*[x for i, m in enumerate(METHODS) for x in (F.lit(m), F.lit(i))])
    bt = backtest(series, by=keys).withColumn("_o", F.element_at(order, F.col("method")))
    linear = bt.filter(F.col("method") == "linear").select(
        *keys, ((F.col("mape") > switch_above) & F.col("backtested")).alias("_switch"))
    best = (bt.filter("backtested").groupBy(*keys)
            .agg(F.min_by("method", F.struct("mape", "_o")).alias("_best")))
    choice = linear.join(best, keys, "left").select(
        *keys, F.when(F.col("_switch"), F.coalesce("_best", F.lit("linear"))).otherwise(F.lit("linear"))
        .alias("method"))
    parts = [fn(series, horizon, by=keys).withColumn("method", F.lit(name)) for name, fn in METHODS.items()]
    allf = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return _unkeyed(allf.join(choice, [*keys, "method"], "inner"), by)
