"""Jobs over ratings (``product_ratings``) and weighted scores (``score_sheets``).

The user-defined functions here have two forms: a native one built from
Spark aggregates, which the jobs use because it aggregates map-side, and a
registered one that SQL users can call by name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tidewater.operators.ranking import top_n
from tidewater.sources.tables import read_table


def grouping_sets_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Row counts for all 8 subsets of (supplier, product, rating); gid tells rolled-up columns from NULLs."""
    r = read_table(spark, base, "product_ratings")
    return r.cube("supplier_id", "product_id", "rating").agg(
        F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("cnt")).select(
        "gid", "supplier_id", "product_id", "rating", "cnt")


def weighted_average(score, weight) -> F.Column:
    """sum(score * weight) / sum(weight) over rows with both set, as DOUBLE; NULL when the weights sum to 0."""
    usable = score.isNotNull() & weight.isNotNull()
    num = F.sum(F.when(usable, score.cast("long") * weight.cast("long")))
    den = F.sum(F.when(usable, weight.cast("long")))
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


@pandas_udf(DoubleType())
def _weighted_avg_udaf(score: pd.Series, weight: pd.Series) -> float | None:
    ok = score.notna() & weight.notna()
    if not ok.any():
        return None
    s = score[ok].astype("int64")
    w = weight[ok].astype("int64")
    total = int(w.sum())
    return None if total == 0 else float(int((s * w).sum())) / total


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg") -> str:
    """Register the weighted average as an aggregate usable from SQL: ``weighted_avg(score, weight)``."""
    spark.udf.register(name, _weighted_avg_udaf)
    return name


def weighted_avg(spark: SparkSession, base: str) -> DataFrame:
    """Weighted average score per name.  Also registers the SQL aggregate of the same name."""
    register_weighted_avg(spark)
    s = read_table(spark, base, "score_sheets")
    return s.groupBy("name").agg(weighted_average(F.col("score"), F.col("weight")).alias("w_avg"))


def top2_per_name(spark: SparkSession, base: str, n: int = 2, positive_only: bool = False) -> DataFrame:
    """Table aggregate: the two largest scores of each name as (score, rank) rows, repeats kept.

    ``positive_only`` hides values <= 0, as an accumulator starting at zero would.
    """
    s = read_table(spark, base, "score_sheets").where(F.col("score").isNotNull())
    if positive_only:
        s = s.where(F.col("score") > 0)
    t = top_n(s, ["name"], [F.col("score").desc()], n, "rnk")
    return t.select("name", "score", F.col("rnk").cast("int"))


GROUPING_SETS_RATINGS_SQL = """SELECT CAST(GROUPING(supplier_id, product_id, rating) AS INTEGER) AS gid,
  supplier_id, product_id, rating, count(*) AS cnt
FROM product_ratings GROUP BY CUBE (supplier_id, product_id, rating)"""

WEIGHTED_AVG_SQL = """SELECT name, CASE WHEN sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END) = 0
  THEN NULL ELSE
  CAST(sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(score AS BIGINT) * weight END) AS DOUBLE)
  / sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END) END AS w_avg
FROM score_sheets GROUP BY name"""

TOP2_PER_NAME_SQL = """SELECT name, score, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rnk
  FROM score_sheets WHERE score IS NOT NULL) WHERE rnk <= 2"""
