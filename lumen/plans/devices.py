"""What is known of a device over time, and which devices belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.columns import day_of, latest_non_null
from lumen.operators.components import connected_components
from lumen.plans.devicelogs import IDS, prepared_month
from lumen.session import run_dir
from lumen.sources.tables import read_table

DEVICE = ("internal_app_id", "external_did")
#: Advertising id of devices whose owner does not want to be tracked.
NO_TRACKING = "00000000-0000-0000-0000-000000000000"


def device_history(prepared: DataFrame) -> DataFrame:
    """One row per device and longest period in which its ids stay the same.

    At any time an id is the latest non-null one seen until then (the greatest
    of several at one instant).  ``valid_to`` is the start of the next period,
    null for the last.  Rows without a time are ignored.

    A device's rows are put in order day by day.  Each day starts from the ids
    known before it, which come from one row per device and day, so a device
    with very many events is spread over as many tasks as it has days.
    """
    rows = (prepared.where(F.col("event_datetime").isNotNull()).groupBy(*DEVICE, F.col("event_datetime").alias("at"))
            .agg(*[F.max(c).alias(c) for c in IDS]).withColumn("day", day_of("at")))
    past = Window.partitionBy(*DEVICE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (rows.groupBy(*DEVICE, "day").agg(*[latest_non_null(c, "at").alias(c) for c in IDS])
             .select(*DEVICE, "day", *[F.last(c, ignorenulls=True).over(past).alias(c) for c in IDS],
                     F.count("*").over(past).alias("days")).where("days > 0").drop("days"))
    so_far = Window.partitionBy(*DEVICE, "day").orderBy(F.col("at").asc_nulls_first())
    state = F.struct(*[F.last(c, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
                       for c in IDS])
    changes = (rows.unionByName(known, allowMissingColumns=True).withColumn("state", state)
               .withColumn("before", F.lag("state").over(so_far))
               .where(F.col("at").isNotNull() & ~F.col("state").eqNullSafe(F.col("before"))))
    return changes.select(*DEVICE, F.col("at").alias("valid_from"),
                          F.lead("at").over(Window.partitionBy(*DEVICE).orderBy("at")).alias("valid_to"), "state.*")


def _named(value: Column) -> Column:
    """Values that identify somebody; others become null."""
    return F.when((F.trim(value) != "") & (value != NO_TRACKING), value)


def device_owners(sightings: DataFrame, work: str) -> DataFrame:
    """``owner_id`` of each device and how many ``devices`` the owner has.

    ``sightings`` are rows (internal_app_id, external_did, profile,
    advertising_id).  Devices that ever showed the same profile of one
    application, or the same advertising id, belong together, also through
    others.  The owner is named after the least '<application>:<device>'.
    Null and blank values, and the id of devices that refuse tracking, link nothing.
    """
    device = F.concat_ws(":", F.col("internal_app_id"), F.col("external_did"))
    shown = F.array(F.struct(F.col("internal_app_id").alias("scope"), _named(F.col("profile")).alias("value")),
                    F.struct(F.lit(None).cast("string").alias("scope"), _named(F.col("advertising_id")).alias("value")))
    seen = sightings.select(*DEVICE, device.alias("device"), F.inline(shown)).distinct()
    values = seen.where("value is not null")
    # one link to the least device of each value stands for all pairs that share it
    least = values.groupBy("scope", "value").agg(F.min("device").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = values.join(least, values["scope"].eqNullSafe(least["scope"]) & (values["value"] == least["value"])).select(
        F.col("device").alias("a"), F.col("least").alias("b"))
    owners = connected_components(links, work)
    found = (seen.select(*DEVICE, "device").distinct().join(owners, F.col("device") == F.col("node"), "left")
             .select(*DEVICE, F.coalesce("component", "device").alias("owner_id")))
    return found.join(found.groupBy("owner_id").agg(F.count("*").alias("devices")), "owner_id").select(
        *DEVICE, "owner_id", "devices")


# ---- entry points over a folder of tables ---------------------------------

def device_history_job(spark: SparkSession, root: str) -> DataFrame:
    return device_history(prepared_month(*[read_table(spark, root, t)
                                           for t in ("tracker_one_logs", "tracker_two_logs", "geo_countries")]))


def device_owners_job(spark: SparkSession, root: str) -> DataFrame:
    one, two, known = (read_table(spark, root, t) for t in ("tracker_one_logs", "tracker_two_logs", "device_snapshots"))
    sources = [one.select(F.lit("1"), "device_id", "user_id", "idfa"),
               two.select(F.lit("2"), "uniq_device_id", "profile_id", "ios_ifa"),
               known.select("internal_app_id", "external_did", "external_profile_id", "ios_ifa")]
    first, *others = [s.toDF(*DEVICE, "profile", "advertising_id") for s in sources]
    for other in others:
        first = first.unionByName(other)
    return device_owners(first, run_dir(spark, "device-owners"))
