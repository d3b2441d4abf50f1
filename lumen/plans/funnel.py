"""Ordered funnels: how many devices pass through given events in the given order.

How far a device gets is worked out minute by minute: for every step it may
have reached before, the step it has reached after the minute.  These short
lists are then chained over the day.  A device that sends very many events is
so spread over tasks, and only its minutes meet again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import day_of, floor_slot
from lumen.sources.tables import read_table

PURCHASE_STEPS = ("session_start", "view_item", "add_to_cart", "checkout")
MINUTE_MICROS = 60_000_000


def _after(events: Column, steps: int) -> Column:
    """For 0 ... ``steps`` steps done before, the steps done after ``events`` (time, step) in order of time.

    The next step counts only at a later time than the one before it.
    """
    before = F.array(*[F.struct(F.lit(done).alias("done"), F.lit(None).cast("timestamp").alias("at"))
                       for done in range(steps + 1)])

    def take(state: Column, event: Column) -> Column:
        moved = F.struct(event["step"].alias("done"), event["time"].alias("at"))
        return F.transform(state, lambda s: F.when(
            (s["done"] + 1 == event["step"]) & (s["at"].isNull() | (s["at"] < event["time"])), moved).otherwise(s))

    return F.aggregate(events, before, take, lambda state: F.transform(state, lambda s: s["done"]))


def ordered_funnel(events: DataFrame, group: str, unit: str, name: str, time: str,
                   steps: tuple[str, ...] = PURCHASE_STEPS) -> DataFrame:
    """Per ``group``, UTC day and step: the units that reach the step, and their share of those at step 1.

    A unit reaches step k if events named ``steps[0]`` ... ``steps[k-1]``
    occur that day at strictly rising times, with any others between.  Days
    of a group on which no unit starts give no rows; rows without a time,
    unit or listed name are ignored.
    """
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(name)).cast("int")
    minutes = (events.select(F.col(group), F.col(unit), F.col(time).alias("time"), step.alias("step"))
               .where(F.col(unit).isNotNull() & F.col("time").isNotNull() & (F.col("step") > 0))
               .groupBy(group, unit, floor_slot("time", MINUTE_MICROS).alias("minute"))
               .agg(F.array_sort(F.collect_set(F.struct("time", "step"))).alias("events"))
               .select(group, unit, "minute", _after(F.col("events"), len(steps)).alias("after")))
    reached = F.aggregate(F.array_sort(F.collect_list(F.struct("minute", "after"))), F.lit(0),
                          lambda done, m: F.element_at(m["after"], done + 1))
    days = minutes.groupBy(group, unit, day_of("minute").alias("day")).agg(reached.alias("reached"))
    counts = days.where("reached > 0").groupBy(group, "day").agg(
        *[F.count_if(F.col("reached") >= k + 1).alias(f"n{k}") for k in range(len(steps))])
    rows = F.array(*[F.struct(F.lit(k + 1).alias("step"), F.lit(s).alias("event_name"), F.col(f"n{k}").alias("devices"),
                              (F.col(f"n{k}") / F.col("n0")).alias("share_of_start")) for k, s in enumerate(steps)])
    return counts.select(group, "day", F.inline(rows))


def purchase_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_funnel(read_table(spark, root, "tracker_two_logs"), "application_id", "uniq_device_id",
                          "event_name", "event_datetime")
