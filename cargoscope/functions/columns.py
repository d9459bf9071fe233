"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push down wherever Catalyst can push them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight order states and the subset that counts as revenue-bearing.
ORDER_STATES = ("pending", "confirmed", "processing", "shipped", "delivered",
                "completed", "cancelled", "returned")
NON_NET_STATES = ("cancelled", "returned")

# Order state machine: allowed moves from each state (absent states have no exit).
ORDER_TRANSITIONS = {
    "pending": ["confirmed", "cancelled"],
    "confirmed": ["processing", "cancelled"],
    "processing": ["confirmed", "shipped", "cancelled"],
    "shipped": ["delivered", "returned", "cancelled"],
    "delivered": ["completed", "cancelled"],
}

# Shipment states that end tracking.
CLOSED_SHIPMENT_STATES = ("delivered", "returned_to_sender", "returned", "cancelled")
# Shipment states still moving through the network.
ACTIVE_SHIPMENT_STATES = ("created", "label_created", "awaiting_pickup", "picked_up",
                          "in_transit", "at_hub", "out_for_delivery",
                          "delivery_attempted", "held_at_office")
FAILED_SHIPMENT_STATES = ("failed", "returned", "returned_to_sender")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def is_live(deleted_at: str | Column = "deleted_at") -> Column:
    """A row is live while it carries no soft-delete time."""
    return col(deleted_at).isNull()


def is_net_order(status: str | Column = "status",
                 deleted_at: str | Column = "deleted_at") -> Column:
    """Live and neither cancelled nor returned (exact, case-sensitive)."""
    return is_live(deleted_at) & ~col(status).isin(*NON_NET_STATES)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microsecond difference ``end - start`` as a long."""
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (no truncation)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    m = micros_between(start, end)
    return F.when(m >= 0, F.floor(m / F.lit(MICROS_PER_DAY))).otherwise(
        F.ceil(m / F.lit(MICROS_PER_DAY))).cast("long")


def transit_hours(created: str | Column = "created_at",
                  finished: str | Column = "updated_at") -> Column:
    """A shipment's transit time; ``finished`` defaults to its last update."""
    return hours_between(created, finished)


def address_city(address: str | Column = "address") -> Column:
    """Trimmed third comma-separated field of an address, or ``Unknown``."""
    part = F.trim(F.split_part(col(address), F.lit(","), F.lit(3)))
    return F.when(part.isNull() | (part == ""), F.lit("Unknown")).otherwise(part)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")),
                      F.lit(0.0))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half-up to two places, 0 when the whole is 0 or null."""
    share = F.try_divide(F.lit(100.0) * col(part), col(whole).cast("double"))
    return F.coalesce(F.round(share, 2), F.lit(0.0))


def blank(c: str | Column) -> Column:
    """True for NULL or an all-whitespace string."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def utc_ts(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal for a UTC instant or the start of a UTC day."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_timestamp(F.lit(str(value)))


def as_date(value: str | _dt.date) -> _dt.date:
    """A calendar date from a date, a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """A naive UTC datetime from a datetime, a date (midnight) or ISO text.

    Values with a zone or offset (``Z``, ``+02:00``) are converted to UTC;
    naive values are taken as UTC already.
    """
    if isinstance(value, _dt.datetime):
        dt = value
    elif isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    else:
        dt = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is not None:
        dt = dt.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return dt


def within_days(ts: str | Column, start: str | _dt.date | None,
                end: str | _dt.date | None) -> Column:
    """``ts`` inside the whole UTC days ``start`` .. ``end`` (both inclusive)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col(ts) >= utc_ts(as_date(start)))
    if end is not None:
        cond = cond & (col(ts) < utc_ts(as_date(end) + _dt.timedelta(days=1)))
    return cond


def within_instants(ts: str | Column, start, end) -> Column:
    """``ts`` in the half-open instant range ``[start, end)``."""
    return (col(ts) >= utc_ts(as_datetime(start))) & (col(ts) < utc_ts(as_datetime(end)))


def transitions_map() -> Column:
    """The order state machine as a literal map state -> allowed next states."""
    return F.create_map(*[x for k, v in ORDER_TRANSITIONS.items()
                          for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])


def order_move_allowed(current: str | Column, target: str | Column) -> Column:
    """True when the order state machine allows ``current -> target``."""
    allowed = F.element_at(transitions_map(), col(current))
    return F.coalesce(F.array_contains(allowed, col(target)), F.lit(False))
