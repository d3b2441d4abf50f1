"""Group facts on every row, and connected components, without hot tasks.

A group of equal keys may hold a large share of all rows.  ``group_table`` and ``spread``
reduce each group inside small salted parts and send the result back to those
parts, so no task ever receives a whole group of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.session import shared_dir

SALTS = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before them.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_table(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key``: its smallest ``value`` (``least``), row count (``size``) and salts."""
    parts = (rows.groupBy(key, salt_of(value).alias("salt"))
             .agg(F.min(value).alias("least"), F.count("*").alias("size")))
    return parts.groupBy(key).agg(F.min("least").alias("least"), F.sum("size").alias("size"),
                                  F.collect_list("salt").alias("salts"))


def spread(rows: DataFrame, groups: DataFrame, key: str, value: str) -> DataFrame:
    """Join the columns of a ``group_table`` back to the rows, one salted part at a time."""
    parts = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return rows.withColumn("salt", salt_of(value)).join(parts, [key, "salt"]).drop("salt")


def salt_of(value: str):
    return F.pmod(F.xxhash64(value), F.lit(SALTS)).cast("int")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two rewrites of the edge list until it no longer changes: every
    larger neighbour of a node is hung below the node's smallest neighbour,
    then every node and its smaller neighbours below the smallest of them.
    Both keep components intact and end in one star around each smallest node.
    Only pairs of numbers meet at a node, and Spark spills them where they are many.
    """
    least = F.least("u", F.min("v").over(Window.partitionBy("u")))
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    changed = True
    while changed:
        sides = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
        hung = (edges.select(sides.alias("e")).select("e.u", "e.v").withColumn("least", least).where("v > u")
                .select(F.col("v").alias("u"), F.col("least").alias("v"), (F.col("least") < F.col("u")).alias("moved")))
        below = hung.withColumn("least", least)
        ends = F.array(F.struct("u", "moved"), F.struct(F.col("v").alias("u"), (F.col("least") < F.col("v")).alias("moved")))
        edges = stored(below.select(F.explode(ends).alias("e"), "least").where("e.u <> least")
                       .groupBy(F.col("e.u").alias("u"), F.col("least").alias("v")).agg(F.max("e.moved").alias("moved")),
                       "edges")
        changed = bool(edges.agg(F.max("moved")).first()[0])
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows that stand in the order of ``key`` so that none ends inside a key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[key] == batch[key].iat[-1]).to_numpy()
        if held and (held[0][key].iat[0] != batch[key].iat[-1] or not last.all()):
            yield pd.concat([*held, batch[~last]])
            held = []
        elif not held and not last.all():
            yield batch[~last]
        held.append(batch[last])
    if held:
        yield pd.concat(held)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
