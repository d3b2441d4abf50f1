"""Raw inputs as delivered, read into the shapes the jobs take, and catalog tables.

* vacancy search responses: one JSON document per file, ``items`` holding the
  vacancies; read with a fixed schema so no inference pass runs over the files;
* letter images: a folder tree of ``<label>/<file>`` pictures, decoded by
  Spark's image source on the executors (channel order B, G, R, A);
* a catalog table that is created on first load and afterwards receives new
  partitions, replacing those a repeated load writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampType)

from lumen.session import use_utc

SNIPPET = StructType([StructField("requirement", StringType()),
                      StructField("responsibility", StringType())])
VACANCY_ITEM = StructType([StructField("id", StringType()), StructField("name", StringType()),
                           StructField("snippet", SNIPPET)])
RESPONSE = StructType([StructField("items", ArrayType(VACANCY_ITEM))])

VACANCY_COLUMNS = ["response_id", "fetched_at", "search_text", "items"]
IMAGE_COLUMNS = ["image_id", "origin", "height", "width", "n_channels", "mode", "data"]


def read_vacancy_responses(spark: SparkSession, path: str, search_text: str | None = None,
                           skip_corrupt: bool = False) -> DataFrame:
    """One row per response file: (response_id, fetched_at, search_text, items).

    ``response_id`` is a 64-bit hash of the file path, ``fetched_at`` the
    file's modification time and ``search_text`` the query the responses
    answer (the documents themselves do not carry it).  Files are split over
    tasks; a file is one document, so it is never split itself.  A file that
    is not valid JSON (e.g. a truncated download) fails the read, or is left
    out with ``skip_corrupt``; it never counts as a response without items.
    """
    use_utc(spark)
    mode = "DROPMALFORMED" if skip_corrupt else "FAILFAST"
    raw = spark.read.schema(RESPONSE).option("multiLine", "true").option("mode", mode).json(path)
    meta = F.col("_metadata")
    return raw.select(
        F.xxhash64(meta["file_path"]).cast(LongType()).alias("response_id"),
        meta["file_modification_time"].cast(TimestampType()).alias("fetched_at"),
        F.lit(search_text).cast(StringType()).alias("search_text"),
        F.coalesce(F.col("items"), F.array().cast(ArrayType(VACANCY_ITEM))).alias("items"))


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decoded pictures below ``path`` in the shape of the letter image table.

    Files that cannot be decoded are dropped by the image source;
    ``image_id`` is a 64-bit hash of the file's URI.
    """
    img = (spark.read.format("image").option("recursiveFileLookup", "true")
           .option("dropInvalid", "true").load(path))
    return img.select(
        F.xxhash64("image.origin").alias("image_id"), F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"), F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"))


def load_catalog_table(df: DataFrame, name: str, partition_by: list[str],
                       replace_partitions: bool = True) -> None:
    """Create table ``name`` (parquet, partitioned) on first load, then insert by column name.

    With ``replace_partitions`` a repeated load of the same partitions (a
    retried daily run) replaces them instead of adding duplicate rows; other
    partitions are kept.  Without it the rows are appended.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(name)
        return
    columns = spark.table(name).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows for {name} lack columns {missing}")
    writer = df.select(*columns).write
    if not replace_partitions:
        writer.insertInto(name)
        return
    # an insert into a catalog table takes the overwrite mode from the session only
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        writer.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
