"""Tracker event logs of two outside systems, unified, and the daily device table.

Raw rows of each system are mapped onto one prepared-log schema (system 1
also gets its country code from a geo dimension matched on the first six
characters of the device language).  Prepared logs are stored partitioned by
``internal_app_id`` and upload ``date``; the device table keeps per device
the first and last event time and the latest non-null identifiers, one
partition per application and day, each day built from the day before.

Day filters use the ``date`` column, so with the raw layout partitioned by
upload day only that day's files are read.  Every write replaces exactly
the partitions it produces, which makes reruns and retries idempotent.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from lumen.functions.columns import DAY, as_date, latest_non_null
from lumen.session import run_dir
from lumen.sources.sinks import is_finished
from lumen.sources.tables import check_columns, read_optional, read_table

SYSTEM_ONE, SYSTEM_TWO = "external_system_1", "external_system_2"
PREPARED_COLUMNS = ("external_did", "event_name", "event_datetime", "event_json", "date", "push_token",
                    "ios_ifa", "external_profile_id", "external_app_id", "external_system",
                    "internal_app_id", "country_iso_code", "device_locale")
PREPARED_SCHEMA = StructType([
    StructField(c, TimestampType() if c == "event_datetime" else DateType() if c == "date" else StringType())
    for c in PREPARED_COLUMNS])
IDS = ("push_token", "ios_ifa", "external_profile_id", "external_app_id")
DEVICE_COLUMNS = ("external_did", "date", "first_event_datetime", "last_event_datetime", *IDS,
                  "internal_app_id")
DEVICE_FILE_SCHEMA = StructType(
    [StructField("external_did", StringType()),
     StructField("first_event_datetime", TimestampType()),
     StructField("last_event_datetime", TimestampType())]
    + [StructField(c, StringType()) for c in IDS])
LOCALE_PREFIX = 6
DROPPED = "-dropped"  # added to the path of a prepared table

# Sample month of the bundled entry points.
SAMPLE_DAY = dt.date(2024, 4, 15)
MONTH_START = dt.date(2024, 4, 1)
MONTH_END = dt.date(2024, 4, 30)


class UnknownSystem(ValueError):
    """The tracker system name has no mapping."""


def internal_app_id(external_system: str = "external_system") -> F.Column:
    return F.substring(F.col(external_system), -1, 1)


def locale_prefix(language: str = "language") -> F.Column:
    return F.substring(F.col(language), 1, LOCALE_PREFIX)


def system_one_rows(raw1: DataFrame) -> DataFrame:
    """System 1 rows in the prepared layout, before the country match."""
    check_columns(raw1, "tracker_one_logs")
    return raw1.select(
        F.col("device_id").alias("external_did"),
        F.col("event_type").alias("event_name"),
        F.col("event_time").alias("event_datetime"),
        F.concat(F.col("user_properties"), F.col("event_properties")).alias("event_json"),
        "date",
        F.get_json_object("user_properties", "$.registration_id").alias("push_token"),
        F.col("idfa").alias("ios_ifa"),
        F.col("user_id").alias("external_profile_id"),
        F.col("application_id").alias("external_app_id"),
        "external_system",
        internal_app_id().alias("internal_app_id"),
        locale_prefix().alias("device_locale"))


def unify_sys1(raw1: DataFrame, geo: DataFrame, how: str = "inner") -> DataFrame:
    """System 1 rows with a country match (``how='left'`` keeps the others with a null code)."""
    check_columns(geo, "geo_countries")
    dim = geo.select("device_locale", "country_iso_code")
    return system_one_rows(raw1).join(dim, "device_locale", how).select(*PREPARED_COLUMNS)


def unify_sys2(raw2: DataFrame) -> DataFrame:
    """System 2 rows in the prepared layout; the device id doubles as push token."""
    check_columns(raw2, "tracker_two_logs")
    return raw2.select(
        F.col("uniq_device_id").alias("external_did"), "event_name", "event_datetime", "event_json",
        "date", F.col("uniq_device_id").alias("push_token"), "ios_ifa",
        F.col("profile_id").alias("external_profile_id"),
        F.col("application_id").alias("external_app_id"), "external_system",
        internal_app_id().alias("internal_app_id"), "country_iso_code", "device_locale")


def unmatched_locales(raw1: DataFrame, geo: DataFrame) -> DataFrame:
    """System 1 rows the country match drops, per upload day and locale prefix."""
    dim = geo.select("device_locale")
    rows = raw1.select("date", "device_id", locale_prefix().alias("device_locale"))
    dropped = rows.join(dim, "device_locale", "left_anti")
    return (dropped.groupBy("date", "device_locale")
            .agg(F.count("*").alias("rows"), F.count_distinct("device_id").alias("devices")))


def prepared_month(raw1: DataFrame, raw2: DataFrame, geo: DataFrame) -> DataFrame:
    """Prepared rows of both systems, all upload days."""
    return unify_sys1(raw1, geo).unionByName(unify_sys2(raw2))


def prepare_day(system: str, raw1: DataFrame | None, raw2: DataFrame | None,
                geo: DataFrame | None, day) -> DataFrame:
    """Prepared rows of one system and upload day; unknown system names raise before any work."""
    day = as_date(day)
    if system == SYSTEM_ONE:
        if raw1 is None or geo is None:
            raise ValueError("system 1 needs its raw log and the geo dimension")
        return unify_sys1(raw1.where(F.col("date") == F.lit(day)), geo)
    if system == SYSTEM_TWO:
        if raw2 is None:
            raise ValueError("system 2 needs its raw log")
        return unify_sys2(raw2.where(F.col("date") == F.lit(day)))
    raise UnknownSystem(f"no mapping for tracker system {system!r}")


def partition_path(table: str, app: str, day: dt.date) -> str:
    return os.path.join(table, f"internal_app_id={app}", f"date={day.isoformat()}")


@dataclass
class PreparedDay:
    rows: DataFrame
    dropped_rows: int


def prepare_raw_logs(spark: SparkSession, system: str, raw1: DataFrame | None,
                     raw2: DataFrame | None, geo: DataFrame | None, day, table: str) -> PreparedDay:
    """Prepare one upload day of one system and replace its partition of ``table``.

    Returns the written rows (read back) and how many raw rows the country
    match dropped (always 0 for system 2).  The counts of all days are also
    kept as a table of their own, see ``dropped_rows``.
    """
    day = as_date(day)
    rows = prepare_day(system, raw1, raw2, geo, day)
    app = system[-1]
    dropped = 0
    if system == SYSTEM_ONE:
        dropped = (unmatched_locales(raw1.where(F.col("date") == F.lit(day)), geo)
                   .agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    count = spark.createDataFrame([(int(dropped),)], "dropped_rows bigint")
    count.write.mode("overwrite").parquet(partition_path(table + DROPPED, app, day))
    # the rows come last: with them the day counts as finished
    rows.drop("internal_app_id", "date").write.mode("overwrite").parquet(partition_path(table, app, day))
    back = read_prepared(spark, table).where((F.col("internal_app_id") == app) & (F.col("date") == F.lit(day)))
    return PreparedDay(back, int(dropped))


def read_prepared(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table of prepared logs; none if no day was ever written."""
    rows = read_optional(spark, table, PREPARED_SCHEMA)
    return spark.createDataFrame([], PREPARED_SCHEMA) if rows is None else rows.select(*PREPARED_COLUMNS)


def dropped_rows(spark: SparkSession, table: str) -> DataFrame:
    """Raw rows that the country match dropped (``dropped_rows``) per internal_app_id and date of a prepared table."""
    return (spark.read.schema("dropped_rows bigint, internal_app_id string, date date").parquet(table + DROPPED)
            .select("internal_app_id", "date", "dropped_rows"))


def prepare_logs_month(spark: SparkSession, raw1: DataFrame, raw2: DataFrame, geo: DataFrame, table: str,
                       again: Collection[dt.date] = (), at_once: int = 8) -> DataFrame:
    """Prepare every upload day of both systems into ``table`` and read it back.

    Each system and day is a job and a commit of its own, ``at_once`` of them
    side by side, so a stop loses only the days under way.  Days that an
    earlier run finished are left alone unless they are named in ``again``.
    """
    waiting = [(system, day) for system, raw in ((SYSTEM_ONE, raw1), (SYSTEM_TWO, raw2))
               for day, in raw.select("date").where("date is not null").distinct().collect()
               if day in again or not is_finished(spark, partition_path(table, system[-1], day))]
    with ThreadPoolExecutor(at_once) as pool:
        jobs = [pool.submit(prepare_raw_logs, spark, system, raw1, raw2, geo, day, table) for system, day in sorted(waiting)]
        for job in jobs:
            job.result()
    return read_prepared(spark, table)


def device_daily_agg(prepared: DataFrame) -> DataFrame:
    """Per (application, device, upload day): first / last event time and greatest non-null ids."""
    return (prepared.groupBy("internal_app_id", "external_did", "date")
            .agg(F.min("event_datetime").alias("first_event_datetime"),
                 F.max("event_datetime").alias("last_event_datetime"),
                 *[F.max(c).alias(c) for c in IDS]))


def active_devices_daily(prepared: DataFrame) -> DataFrame:
    """Distinct devices, rows and late rows per (application, upload day)."""
    late = F.to_date("event_datetime") < F.col("date")
    return (prepared.groupBy("internal_app_id", "date")
            .agg(F.count_distinct("external_did").alias("devices"), F.count("*").alias("events"),
                 F.count_if(late).alias("late_events")))


def approx_active_devices(prepared: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct devices per (application, upload day) from HLL sketches (mergeable across days)."""
    return (prepared.groupBy("internal_app_id", "date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("external_did", lg_k)).alias("devices_approx")))


def registration_changes(unified1: DataFrame) -> DataFrame:
    """Devices with two or more distinct push tokens, first token time and latest token."""
    rows = unified1.where(F.col("push_token").isNotNull())
    g = (rows.groupBy("external_did")
         .agg(F.count_distinct("push_token").alias("tokens"),
              F.min("event_datetime").alias("first_seen"),
              latest_non_null("push_token", "event_datetime").alias("last_token")))
    return g.where(F.col("tokens") >= 2)


def _today_devices(today: DataFrame) -> DataFrame:
    return (today.groupBy("external_did")
            .agg(F.min("event_datetime").alias("t_first"), F.max("event_datetime").alias("t_last"),
                 *[latest_non_null(c, "event_datetime").alias(f"t_{c}") for c in IDS]))


def merge_devices(today: DataFrame, previous: DataFrame | None, app: str, day) -> DataFrame:
    """Device table of ``day``: today's devices updated, previous devices carried over.

    first / last = least / greatest of previous and today's times; each id is
    today's latest non-null value (by event time, ties by value), else the
    previous one.  Without a previous table, today's devices only.
    """
    day = as_date(day)
    t = _today_devices(today)
    if previous is None:
        out = t.select("external_did", F.col("t_first").alias("first_event_datetime"),
                       F.col("t_last").alias("last_event_datetime"),
                       *[F.col(f"t_{c}").alias(c) for c in IDS])
    else:
        p = previous.select("external_did", F.col("first_event_datetime").alias("p_first"),
                            F.col("last_event_datetime").alias("p_last"),
                            *[F.col(c).alias(f"p_{c}") for c in IDS])
        j = t.join(p, "external_did", "full")
        out = j.select("external_did", F.least("t_first", "p_first").alias("first_event_datetime"),
                       F.greatest("t_last", "p_last").alias("last_event_datetime"),
                       *[F.coalesce(f"t_{c}", f"p_{c}").alias(c) for c in IDS])
    return out.select("external_did", F.lit(day).alias("date"), "first_event_datetime",
                      "last_event_datetime", *IDS, F.lit(app).alias("internal_app_id"))


def device_update_as_coded(today: DataFrame, snapshot: DataFrame, app: str, day) -> DataFrame:
    """The legacy update rule: grouped non-null-event rows (greatest ids), followed by
    the previous values of devices of each null-event row; no carry-over of absent devices."""
    day = as_date(day)
    a = (today.where(F.col("event_name").isNotNull()).groupBy("external_did")
         .agg(F.min("event_datetime").alias("first_event_datetime"),
              F.max("event_datetime").alias("last_event_datetime"), *[F.max(c).alias(c) for c in IDS]))
    prev = snapshot.select("external_did", "first_event_datetime", "last_event_datetime", *IDS)
    b = today.where(F.col("event_name").isNull()).select("external_did").join(prev, "external_did")
    cols = ["external_did", F.lit(day).alias("date"), "first_event_datetime", "last_event_datetime",
            *IDS, F.lit(app).alias("internal_app_id")]
    return a.select(*cols).unionByName(b.select(*cols))


def read_device_partition(spark: SparkSession, table: str, app: str, day: dt.date) -> DataFrame | None:
    """One day's device table, or ``None`` when no run has finished writing it."""
    path = partition_path(table, app, day)
    return spark.read.schema(DEVICE_FILE_SCHEMA).parquet(path) if is_finished(spark, path) else None


def update_devices_table(spark: SparkSession, today: DataFrame, table: str, app: str, day,
                         start: DataFrame | None = None) -> DataFrame:
    """Build ``day``'s device table from today's prepared rows and write its partition.

    The previous day is read from ``table`` (or from ``start`` when that
    partition is absent); without either, today's devices only.  The run
    writes only the partition of ``day`` and reads only that of ``day - 1``.
    """
    day = as_date(day)
    previous = read_device_partition(spark, table, app, day - DAY)
    if previous is None:
        previous = start
    out = merge_devices(today, previous, app, day)
    out.drop("date", "internal_app_id").write.mode("overwrite").parquet(partition_path(table, app, day))
    return device_day(spark, table, app, day)


def device_day(spark: SparkSession, table: str, app: str, day) -> DataFrame:
    """The device table of a day that was written, with its day and application."""
    day = as_date(day)
    return read_device_partition(spark, table, app, day).select(
        "external_did", F.lit(day).alias("date"), "first_event_datetime", "last_event_datetime", *IDS,
        F.lit(app).alias("internal_app_id"))


def backfill_devices(spark: SparkSession, prepared: DataFrame, table: str, app: str, first, last,
                     start: DataFrame | None = None) -> list[dt.date]:
    """Run the daily update for ``first .. last`` in order; days already written are skipped.

    Each day reads the previous day's written partition, so the lineage never
    grows beyond one day.  Returns the days computed in this run.
    """
    first, last = as_date(first), as_date(last)
    done = []
    day = first
    while day <= last:
        if read_device_partition(spark, table, app, day) is None:
            today = prepared.where((F.col("date") == F.lit(day)) & (F.col("internal_app_id") == app))
            update_devices_table(spark, today, table, app, day, start if day == first else None)
            done.append(day)
        day += DAY
    return done


def device_table_as_of(prepared: DataFrame, start: DataFrame | None, app: str, last) -> DataFrame:
    """The device table after daily updates through ``last``, computed in one pass.

    Equal to chaining the daily updates: times are the least / greatest over
    all rows and the start table; each id comes from the latest upload day with
    a non-null value, on that day from the latest event time (ties: greatest).
    """
    last = as_date(last)
    rows = prepared.where((F.col("internal_app_id") == app) & (F.col("date") <= F.lit(last)))
    t = (rows.groupBy("external_did")
         .agg(F.min("event_datetime").alias("t_first"), F.max("event_datetime").alias("t_last"),
              *[latest_non_null(c, "date", "event_datetime").alias(f"t_{c}") for c in IDS]))
    return merge_devices_from_totals(t, start, app, last)


def merge_devices_from_totals(t: DataFrame, start: DataFrame | None, app: str, day: dt.date) -> DataFrame:
    if start is None:
        out = t.select("external_did", F.col("t_first").alias("first_event_datetime"),
                       F.col("t_last").alias("last_event_datetime"), *[F.col(f"t_{c}").alias(c) for c in IDS])
    else:
        p = start.select("external_did", F.col("first_event_datetime").alias("p_first"),
                         F.col("last_event_datetime").alias("p_last"), *[F.col(c).alias(f"p_{c}") for c in IDS])
        j = t.join(p, "external_did", "full")
        out = j.select("external_did", F.least("t_first", "p_first").alias("first_event_datetime"),
                       F.greatest("t_last", "p_last").alias("last_event_datetime"),
                       *[F.coalesce(f"t_{c}", f"p_{c}").alias(c) for c in IDS])
    return out.select("external_did", F.lit(day).alias("date"), "first_event_datetime",
                      "last_event_datetime", *IDS, F.lit(app).alias("internal_app_id"))


# ---- entry points over a folder of tables ---------------------------------

def _raw(spark: SparkSession, root: str):
    return (read_table(spark, root, "tracker_one_logs"), read_table(spark, root, "tracker_two_logs"),
            read_table(spark, root, "geo_countries"))


def _snapshot(spark: SparkSession, root: str, app: str) -> DataFrame:
    return read_table(spark, root, "device_snapshots").where(F.col("internal_app_id") == app)


def unify_logs_sys1_job(spark: SparkSession, root: str) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    return unify_sys1(raw1, geo)


def unify_logs_sys2_job(spark: SparkSession, root: str) -> DataFrame:
    _, raw2, _ = _raw(spark, root)
    return unify_sys2(raw2)


def prepare_raw_logs_job(spark: SparkSession, root: str, system: str = SYSTEM_ONE, day=SAMPLE_DAY,
                         table: str | None = None) -> DataFrame:
    raw1, raw2, geo = _raw(spark, root)
    return prepare_raw_logs(spark, system, raw1, raw2, geo, day, table or run_dir(spark, "prepared_logs")).rows


def prepare_logs_month_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return prepare_logs_month(spark, *_raw(spark, root), table or run_dir(spark, "prepared_logs"))


def unmatched_locales_job(spark: SparkSession, root: str) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    return unmatched_locales(raw1, geo)


def device_daily_agg_job(spark: SparkSession, root: str) -> DataFrame:
    return device_daily_agg(prepared_month(*_raw(spark, root)))


def active_devices_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return active_devices_daily(prepared_month(*_raw(spark, root)))


def approx_active_devices_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_active_devices(prepared_month(*_raw(spark, root)))


def registration_changes_job(spark: SparkSession, root: str) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    return registration_changes(unify_sys1(raw1, geo))


def device_snapshot_merge_job(spark: SparkSession, root: str, day=MONTH_START) -> DataFrame:
    _, raw2, _ = _raw(spark, root)
    today = unify_sys2(raw2.where(F.col("date") == F.lit(as_date(day))))
    return merge_devices(today, _snapshot(spark, root, "2"), "2", day)


def device_update_as_coded_job(spark: SparkSession, root: str, day=MONTH_START) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    today = unify_sys1(raw1.where(F.col("date") == F.lit(as_date(day))), geo)
    return device_update_as_coded(today, _snapshot(spark, root, "1"), "1", day)


def update_devices_table_job(spark: SparkSession, root: str, day=MONTH_START,
                             table: str | None = None) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    today = unify_sys1(raw1.where(F.col("date") == F.lit(as_date(day))), geo) \
        .where(F.col("event_name").isNotNull())
    return update_devices_table(spark, today, table or run_dir(spark, "devices"), "1", day,
                                start=_snapshot(spark, root, "1"))


def device_table_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    raw1, _, geo = _raw(spark, root)
    prepared = unify_sys1(raw1, geo).where(F.col("event_name").isNotNull())
    table = run_dir(spark, "devices")
    backfill_devices(spark, prepared, table, "1", MONTH_START, MONTH_END, _snapshot(spark, root, "1"))
    return device_day(spark, table, "1", MONTH_END)
