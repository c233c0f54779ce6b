"""Forecasts of water levels that rise and fall in waves."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.reports import MAX_LEVEL
from tidewater.sources.tables import readings

CUT = dt.datetime(2024, 5, 6, 2, 30, tzinfo=dt.timezone.utc)

# Waves tried per sensor: k / WAVE_SPAN cycles per minute for k = 1 ... WAVES, so periods from 10 minutes up.
WAVE_SPAN = 2000
WAVES = 200
# Keeps the amplitude small where few minutes back it.
DAMPING = 0.1


def level_forecast(spark: SparkSession, base: str, cut: dt.datetime = CUT, minutes: int = 30) -> DataFrame:
    """Per sensor, the expected level in each of the ``minutes`` after ``cut``, from readings that arrived before it.

    Each sensor gets its mean level plus the one wave that explains most of its readings,
    fitted by least squares.  Readings are reduced to a mean per sensor and minute first,
    and a fit needs only sums, so a busy sensor costs no more than a quiet one.  A sensor's minutes
    are brought together before the waves are tried on them, so no wave's terms are shuffled.
    """
    known = readings(spark, base).where(F.col("vc").between(0, MAX_LEVEL) & (F.col("pt") < F.lit(cut)))
    start = int(cut.timestamp()) // 60
    per_minute = known.groupBy("id", F.floor(F.col("ts") / 60000).alias("_minute")).agg(
        (F.avg("ts") / 60000 - start).alias("t"), F.avg("vc").alias("level")).repartition("id")

    def angle(time):
        return time * F.col("wave") * (2 * math.pi / WAVE_SPAN)

    tried = per_minute.withColumn("wave", F.explode(F.sequence(F.lit(1), F.lit(WAVES)))).select(
        "id", "wave", "level", F.sin(angle(F.col("t"))).alias("s"), F.cos(angle(F.col("t"))).alias("c"))
    damping = DAMPING / F.count("*")
    sums = tried.groupBy("id", "wave").agg(
        F.avg("level").alias("mean"), F.avg("s").alias("mean_s"), F.avg("c").alias("mean_c"),
        (F.var_pop("s") + damping).alias("ss"), (F.var_pop("c") + damping).alias("cc"), F.covar_pop("s", "c").alias("sc"),
        F.covar_pop("s", "level").alias("sy"), F.covar_pop("c", "level").alias("cy"))
    both = F.col("ss") * F.col("cc") - F.col("sc") * F.col("sc")
    fits = sums.withColumns({"a": (F.col("sy") * F.col("cc") - F.col("cy") * F.col("sc")) / both,
                             "b": (F.col("cy") * F.col("ss") - F.col("sy") * F.col("sc")) / both})
    explained = F.col("a") * F.col("sy") + F.col("b") * F.col("cy")
    best = fits.groupBy("id").agg(F.max_by(F.struct("wave", "mean", "mean_s", "mean_c", "a", "b"),
                                           F.struct(explained, -F.col("wave"))).alias("fit")).select("id", "fit.*")
    first = F.lit(start).cast("long")
    ahead = best.withColumn("minute", F.explode(F.sequence(first, first + (minutes - 1))))
    middle = F.col("minute") - start + 0.5
    level = (F.col("mean") + F.col("a") * (F.sin(angle(middle)) - F.col("mean_s"))
             + F.col("b") * (F.cos(angle(middle)) - F.col("mean_c")))
    return ahead.select("id", "minute", F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_LEVEL)), level)).alias("forecast"))
