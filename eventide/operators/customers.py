"""What customers did: sessions and the purchase funnel, from valid events.

Both take events with ``customer``, ``type`` and ``timestamp``. Customers are compared exactly, '' is a
customer like any other and events without one are left out. One customer may hold a large share of all
events: their events are first reduced inside each task, and nothing sorts them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30
FUNNEL_HOURS = 168
# Parts into which a customer's events are split while they meet the customer's entry.
CUSTOMER_PARTS = 16

MINUTE_MICROS = 60_000_000


def customer_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each customer: runs of events at most ``gap_minutes`` apart.

    Events in the same slot of ``gap_minutes`` always share a session, so each slot is reduced to one row
    first. The window then orders slots, whose number the calendar bounds, not events."""
    gap = gap_minutes * MINUTE_MICROS
    at = F.unix_micros("timestamp")
    slots = (
        events.where(F.col("customer").isNotNull())
        .select("customer", at.alias("_at"), (at - F.pmod(at, F.lit(gap))).alias("_slot"), (F.col("type") == "checkout").alias("_checkout"))
        .groupBy("customer", "_slot")
        .agg(
            F.min("_at").alias("_first"),
            F.max("_at").alias("_last"),
            F.count("*").alias("_events"),
            F.count_if("_checkout").alias("_checkouts"),
        )
    )
    in_order = Window.partitionBy("customer").orderBy("_slot")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap, F.lit(True))
    return (
        slots.withColumn("_starts", starts.cast("long"))
        .withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("customer", "_session")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("session_start"),
            F.timestamp_micros(F.max("_last")).alias("session_end"),
            F.sum("_events").alias("events"),
            F.sum("_checkouts").alias("checkouts"),
        )
        .drop("_session")
    )


def purchase_funnel(events: DataFrame, hours: int = FUNNEL_HOURS) -> DataFrame:
    """Customers per UTC day of their first page view, and how many of them put something in the cart and
    then checked out, each strictly later than the step before and within ``hours`` of the page view.

    The first cart after the entry leaves the most time to buy, so it and the last checkout within the
    time decide: a customer bought when that checkout came after that cart."""
    steps = events.where(F.col("customer").isNotNull() & F.col("type").isin("page_view", "add_to_cart", "checkout")).select(
        "customer", "type", F.unix_micros("timestamp").alias("_at")
    )
    entries = steps.where("type = 'page_view'").groupBy("customer").agg(F.min("_at").alias("_entry"))
    later = steps.where("type <> 'page_view'").withColumn("_part", F.pmod(F.xxhash64("_at"), F.lit(CUSTOMER_PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CUSTOMER_PARTS - 1).cast("long")))
    followed = later.join(entries.withColumn("_part", parts), ["customer", "_part"]).where(
        (F.col("_at") > F.col("_entry")) & (F.col("_at") <= F.col("_entry") + F.lit(hours * 60 * MINUTE_MICROS))
    )
    reached = followed.groupBy("customer").agg(
        F.min(F.when(F.col("type") == "add_to_cart", F.col("_at"))).alias("_cart"),
        F.max(F.when(F.col("type") == "checkout", F.col("_at"))).alias("_checkout"),
    )
    return (
        entries.join(reached, "customer", "left")
        .groupBy(F.to_date(F.timestamp_micros("_entry")).alias("day"))
        .agg(
            F.count("*").alias("entered"),
            F.count("_cart").alias("carted"),
            F.count_if(F.col("_checkout") > F.col("_cart")).alias("bought"),
        )
    )


def active_customers(events: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For each UTC day from the first to the last with an active customer, how many distinct customers were
    active in the last so many days, that day included; ``spans`` names the columns. Null customers don't count.

    A customer counts from a day of activity until the span after it ends or the next such day begins. So each
    day of activity adds one to a running number and takes one off later, and nobody is listed day by day."""
    days = events.where(F.col("customer").isNotNull()).select("customer", F.to_date("timestamp").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    changes = [F.struct(F.col("day").alias("at"), *(F.lit(1).alias(n) for n in spans))]
    for name, length in spans.items():
        until = F.least(F.date_add("day", length), F.coalesce("_next", F.date_add("day", length)))
        changes.append(F.struct(until.alias("at"), *(F.lit(-1 if n == name else 0).alias(n) for n in spans)))
    per_day = (
        days.withColumn("_next", following).select("day", F.inline(F.array(*changes)))
        .groupBy(F.col("at").alias("day")).agg(*(F.sum(n).alias(n) for n in spans), F.max(F.col("at") == F.col("day")).alias("_active"))
    )
    # From here on there is one row for each calendar day.
    range_ = per_day.where("_active").agg(F.min("day").alias("_first"), F.max("day").alias("_last")).where("_first IS NOT NULL")
    calendar = range_.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in spans]
    return calendar.join(per_day, "day", "left").select("day", *running)


def customer_retention(events: DataFrame) -> DataFrame:
    """For the customers first active in each UTC month, how many are active in that month and in every later
    one, up to the last month with an active customer. Null customers don't count."""
    month = F.to_date(F.trunc(F.to_date("timestamp"), "month"))
    months = events.where(F.col("customer").isNotNull()).select("customer", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer"))
    active = months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    # From here on there is at most one row for each pair of months.
    sizes = active.where("month = cohort").select("cohort", F.col("active").alias("customers"))
    last = active.agg(F.max("month").alias("_last"))
    grid = sizes.join(F.broadcast(last)).withColumn("month", F.explode(F.sequence("cohort", "_last", F.expr("INTERVAL 1 MONTH"))))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )
