"""Regional period-over-period reports of monthly product statistics.

For a product code and a month m of year y, five slices are compared by
federal district and for the whole country: S1 = (m, y), S2 = the month
before, S3 = that month a year earlier, S4 = all of y, S5 = all of y - 1.
Per slice, district sums of the non-null values and a country total over all
rows (null districts included) are rounded half-even; deltas are symmetric
percentage differences rounded half-even to one decimal.

All five slices come from one scan: each row is emitted once for its
district and once for the country total, and the slice sums are conditional
aggregates of a single grouping, so the table is shuffled once whatever the
number of slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.columns import symmetric_pct_delta
from lumen.sources.tables import read_table

COUNTRY = "Российская Федерация"  # label of the whole-country total row
# Month labels of the client report, January to December.
MONTH_LABELS = ("янв.", "фев.", "мар.", "апр.", "май.", "июн.",
                "июл.", "авг.", "сен.", "окт.", "ноя.", "дек.")

REPORT_CODE = "10.51.1"
REPORT_MONTH, REPORT_YEAR = 3, 2024


#: Quantities are summed as decimals: binary fractions would round sums that end in .5 either way.
QUANTITY = "decimal(20,4)"


def previous_month(m: int, y: int) -> tuple[int, int]:
    return (m - 1, y) if m > 1 else (12, y - 1)


def slice_conditions(m: int, y: int) -> list[Column]:
    pm, py = previous_month(m, y)
    month, year = F.col("month"), F.col("year")
    return [(month == m) & (year == y), (month == pm) & (year == py),
            (month == pm) & (year == py - 1), year == y, year == y - 1]


def slice_values(stats: DataFrame, m: int, y: int, by: list[str]) -> DataFrame:
    """value_1 .. value_5 per (by..., district) and per (by...) total row."""
    conds = slice_conditions(m, y)
    in_any = conds[0]
    for c in conds[1:]:
        in_any = in_any | c
    flagged = stats.select(*by, "district", "value",
                           *[c.alias(f"_s{k}") for k, c in enumerate(conds, 1)],
                           in_any.alias("_any"))
    two = flagged.select(*by, "value", *[f"_s{k}" for k in range(1, 6)],
                         F.explode(F.array(
                             F.struct(F.col("district").alias("key"), F.lit(False).alias("total"),
                                      F.col("_any").alias("keep")),
                             F.struct(F.lit(COUNTRY).alias("key"), F.lit(True).alias("total"),
                                      F.lit(True).alias("keep")))).alias("t"))
    rows = two.where(F.col("t.keep") & F.col("t.key").isNotNull())
    aggs = []
    for k in range(1, 6):
        s = F.col(f"_s{k}")
        aggs += [F.count_if(s).alias(f"_n{k}"), F.sum(F.when(s, F.col("value").cast(QUANTITY))).alias(f"_v{k}")]
    g = rows.groupBy(*by, F.col("t.key").alias("district"), F.col("t.total").alias("_total")).agg(*aggs)
    vals = []
    for k in range(1, 6):
        rounded = F.bround(F.coalesce(F.col(f"_v{k}"), F.lit(0)), 0).cast("bigint")
        vals.append(F.when(F.col("_total") | (F.col(f"_n{k}") > 0), rounded).alias(f"value_{k}"))
    return g.select(*by, "district", *vals)


def _with_deltas(values: DataFrame) -> DataFrame:
    v = [F.col(f"value_{k}") for k in range(1, 6)]
    return (values.withColumn("delta_1", symmetric_pct_delta(v[0], v[1]))
                  .withColumn("delta_2", symmetric_pct_delta(v[0], v[2]))
                  .withColumn("delta_3", symmetric_pct_delta(v[3], v[4])))


def _label(delta: str) -> Column:
    return F.concat(F.col(delta).cast("string"), F.lit("%"))


def _sign(label: Column) -> Column:
    return F.when(label.isNull(), F.lit(None).cast("string")) \
            .when(label.startswith("-"), F.lit("red")).otherwise(F.lit("green"))


def regional_report(stats: DataFrame, code: str = REPORT_CODE, month: int = REPORT_MONTH,
                    year: int = REPORT_YEAR) -> DataFrame:
    """District rows plus the country total for one code, with deltas, labels and colour flags."""
    rows = stats.where(F.col("code") == code).select("district", "month", "year", "value")
    # a row without district and value: the total row is there even if the code has no rows
    nothing = stats.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
    base = _with_deltas(slice_values(rows.unionByName(nothing), month, year, []))
    out = base
    for k in (1, 2, 3):
        out = out.withColumn(f"label_{k}", _label(f"delta_{k}")) \
                 .withColumn(f"sign_{k}", _sign(F.col(f"label_{k}")))
    return out.select("district", "value_1", "value_2", "delta_1", "label_1", "sign_1",
                      "value_3", "delta_2", "label_2", "sign_2",
                      "value_4", "value_5", "delta_3", "label_3", "sign_3")


def client_headers(month: int, year: int) -> dict[str, str]:
    """Column titles of the client report (presentation only)."""
    pm, py = previous_month(month, year)
    lab = MONTH_LABELS
    return {
        "district": "Регионы РФ",
        "value_1": f"{lab[month - 1]}{year - 2000} ",
        "value_2": f"{lab[pm - 1]}{py - 2000}",
        "delta_1": "∆, %",
        "value_3": f"{lab[pm - 1]}{py - 2001}",
        "delta_2": "∆, % ",
        "value_4": f"c нач.{year}",
        "value_5": f"c нач.{year - 1}",
        "delta_3": "∆, %  ",
    }


def with_client_headers(report: DataFrame, month: int, year: int) -> DataFrame:
    return report.withColumnsRenamed(client_headers(month, year))


def region_report_all_codes(stats: DataFrame, month: int = REPORT_MONTH,
                            year: int = REPORT_YEAR) -> DataFrame:
    """The period comparison for every code in one pass."""
    out = _with_deltas(slice_values(stats, month, year, ["code"]))
    return out.select("code", "district", "value_1", "value_2", "delta_1", "value_3", "delta_2",
                      "value_4", "value_5", "delta_3")


def region_conflicting_readings(stats: DataFrame) -> DataFrame:
    """(subject, code, year, month) keys stored more than once, and whether the copies disagree."""
    g = (stats.groupBy("subject", "code", "year", "month")
         .agg(F.count("*").alias("copies"), F.count_distinct("value").alias("distinct_values"),
              F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    return (g.where(F.col("copies") >= 2)
            .withColumn("conflicting", F.col("distinct_values") > 1))


def region_monthly_series(stats: DataFrame) -> DataFrame:
    """Monthly totals per (code, district) and per code for the whole country."""
    keyed = stats.select("code", "year", "month", "value", F.explode(F.array(
        F.struct(F.col("district").alias("d"), F.lit(False).alias("total")),
        F.struct(F.lit(COUNTRY).alias("d"), F.lit(True).alias("total")))).alias("k"))
    rows = keyed.where(F.col("k.total") | F.col("k.d").isNotNull())
    g = rows.groupBy("code", F.col("k.d").alias("district"), F.col("k.total").alias("_t"), "year", "month") \
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count("*").alias("rows"))
    return g.select("code", "district", "year", "month", "total", "rows")


# ---- entry points over a folder of tables ---------------------------------

def _stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_stats")


def regional_report_job(spark: SparkSession, root: str) -> DataFrame:
    return regional_report(_stats(spark, root))


def region_report_all_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return region_report_all_codes(_stats(spark, root))


def region_conflicting_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return region_conflicting_readings(_stats(spark, root))


def region_monthly_series_job(spark: SparkSession, root: str) -> DataFrame:
    return region_monthly_series(_stats(spark, root))
