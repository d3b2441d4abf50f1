"""Output tables written as partitioned parquet.

Every writer replaces only the partitions present in the written frame
(dynamic partition overwrite), so a retried or repeated daily run leaves no
duplicates and other days untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` below ``path``, replacing only the partitions it contains.

    The table is created when absent.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole unpartitioned table, replacing any previous content."""
    df.write.mode("overwrite").parquet(path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed as a whole; a stopped one leaves files but no mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
