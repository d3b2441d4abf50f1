"""Global shuffle of a corpus into equal shards, in two passes that never hold more than one bucket.

First each record goes to a bucket named by a seeded hash; a bucket is small
enough for memory.  Then each bucket is put in random order (Fisher-Yates) and
written.  Bucket after bucket, the rows form one random order of the corpus,
which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.llm.groups import read_table
from lumen.session import shared_dir

BUCKET_BYTES = 32 << 20


def record_size() -> Column:
    """UTF-8 bytes of the text (null: none) and one for its end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def write_shuffled_shards(documents: DataFrame, path: str, shards: int = 16, seed: int = 17,
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to ``path/shard=N`` in random order and return them with ``shard`` and ``slot``.

    ``slot`` counts a shard's rows from 0 without gaps.  The order depends only
    on the rows and the seed.  Columns named shard or slot are replaced; null
    ids and texts are shuffled like others.  Rows equal in id and text share a
    bucket.
    """
    rows = documents.drop("shard", "slot", "bucket", "bucket_start")
    total, size = rows.agg(F.count("*"), F.coalesce(F.sum(record_size()), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int"))
    starts = placed.groupBy("bucket").count().select(  # a row for each bucket
        "bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("bucket_start"))

    def shuffled(bucket: pa.Table) -> pa.Table:
        number, start = bucket["bucket"][0].as_py(), bucket["bucket_start"][0].as_py()
        ordered = bucket.drop_columns(["bucket", "bucket_start"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = np.random.default_rng([seed, number]).permutation(len(ordered))
        place = start + np.arange(len(ordered))
        shard = place * shards // max(total, 1)
        first = -(-shard * total // shards)  # place of the shard's first row
        return (ordered.take(pa.array(order)).append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(place - first)))

    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    placed.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffled, schema).write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(schema).parquet(path)


def shuffled_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards and list what the written shards hold."""
    path = f"{shared_dir(spark)}/llm/shards-{uuid.uuid4().hex}"
    return write_shuffled_shards(read_table(spark, folder, "documents"), path).select(
        "doc_id", record_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
