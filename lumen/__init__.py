"""lumen: product-analytics jobs on Apache Spark.

Daily activity metrics, 15-minute slot monitoring, per-dimension activity
cubes, experiment analysis, regional reports, tracker-log unification with an
incremental device table, vacancy word statistics and a letter-image
classifier, all written as Spark DataFrame plans.
"""

__version__ = "0.1.0"
