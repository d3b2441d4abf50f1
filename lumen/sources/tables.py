"""Input tables: one parquet dataset per table below a folder.

Readers only declare the scan; column pruning and filter pushdown reach the
parquet reader because every job selects and filters with plain column
expressions on the result.
"""

from __future__ import annotations

import os
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lumen.session import use_utc

# Columns each job relies on, per input table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "feed_actions": ("user_id", "post_id", "action", "time", "gender", "age", "country",
                     "city", "os", "source", "exp_group"),
    "message_actions": ("user_id", "reciever_id", "time", "gender", "age", "country",
                        "city", "os", "source", "exp_group"),
    "dialog_messages": ("user_id", "reciever_id", "time", "gender", "age", "country",
                        "city", "os", "source", "exp_group"),
    "tracker_one_logs": ("device_id", "event_type", "event_time", "user_properties",
                         "event_properties", "idfa", "user_id", "language",
                         "external_system", "date", "application_id"),
    "tracker_two_logs": ("uniq_device_id", "event_name", "event_datetime", "event_json",
                         "ios_ifa", "profile_id", "application_id", "country_iso_code",
                         "device_locale", "external_system", "date"),
    "geo_countries": ("device_locale", "country_iso_code"),
    "device_snapshots": ("external_did", "date", "first_event_datetime", "last_event_datetime",
                         "push_token", "ios_ifa", "external_profile_id", "external_app_id",
                         "internal_app_id"),
    "region_stats": ("subject", "code", "district", "month", "year", "value"),
    "vacancy_feeds": ("response_id", "fetched_at", "search_text", "items"),
    "glyph_images": ("image_id", "origin", "height", "width", "n_channels", "mode", "data"),
}


class SchemaMismatch(ValueError):
    """An input table lacks columns a job needs."""


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail early, before any Spark job runs, when ``df`` lacks a needed column."""
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{table} lacks columns {missing}")
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` and check its columns."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if name in REQUIRED_COLUMNS:
        check_columns(df, name)
    return df


def read_query(spark: SparkSession, query: str, root: str | None = None, **parameters) -> DataFrame:
    """Rows of an SQL query.

    ``{name}`` in the text stands for the table ``<root>/<name>.parquet``; other
    tables come from the session's catalog.  ``:name`` stands for one of the
    ``parameters``, which are bound as typed values and never become SQL text.

        read_query(spark, "SELECT count(*) FROM {feed_actions} WHERE time >= :start", "/data", start=monday)
    """
    use_utc(spark)
    names = {name for _, name, _, _ in Formatter().parse(query) if name}
    if names and root is None:
        raise ValueError(f"name the folder of the tables {sorted(names)}")
    return spark.sql(query, args=parameters, **{name: read_table(spark, root, name) for name in names})


def read_optional(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a parquet folder that may not exist yet (e.g. yesterday's snapshot).

    Only a missing path yields ``None``; any other problem is raised.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        condition = exc.getCondition() if hasattr(exc, "getCondition") else None
        if condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


# Header of the regional statistics CSV as delivered, and the column names used here.
REGION_CSV_HEADER = {"Субъект": "subject", "Код ОКПД-2": "code", "Округ": "district",
                     "Месяц": "month", "Год": "year", "Значение": "value"}


def read_region_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered regional statistics CSV with explicit types and English names."""
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
    types = {"subject": StringType(), "code": StringType(), "district": StringType(),
             "month": IntegerType(), "year": IntegerType(), "value": DoubleType()}
    schema = StructType([StructField(src, types[dst]) for src, dst in REGION_CSV_HEADER.items()])
    df = spark.read.csv(path, header=True, schema=schema, sep=",")
    return df.withColumnsRenamed(REGION_CSV_HEADER)
