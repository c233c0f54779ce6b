"""Jobs over binary sample frames (``wave_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codecs import frame_is_valid, oscillation, with_samples
from tidewater.sources.tables import read_table


def _frames(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wave_frames").dropDuplicates(["frame_id"])


def decode_frames(frames: DataFrame) -> DataFrame:
    """One row per sample of each valid frame: frame columns plus ``pos`` and ``sample``."""
    valid = frames.where(frame_is_valid(F.col("payload"), F.col("width")))
    decoded = with_samples(valid, "payload", "width", "_s")
    return decoded.select(*[c for c in frames.columns if c != "payload"],
                          F.posexplode("_s").alias("pos", "sample")).withColumn("pos", F.col("pos").cast("int"))


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames whose payload is not a whole number of samples, with the reason."""
    bad = frames.where(F.col("payload").isNotNull() & ~frame_is_valid(F.col("payload"), F.col("width")))
    return bad.select("frame_id", "channel", "width", F.octet_length("payload").alias("bytes"),
                      F.lit("length not a multiple of width").alias("reason"))


def waveform_samples(spark: SparkSession, base: str) -> DataFrame:
    """Decode frames into (frame_id, pos, sample); malformed frames give no rows."""
    return decode_frames(_frames(spark, base)).select("frame_id", "pos", "sample")


def waveform_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The reject output of :func:`waveform_samples`."""
    return rejected_frames(_frames(spark, base))


def waveform_channel_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: frames and samples, NaN samples, and min, max and mean of the other samples."""
    s = decode_frames(_frames(spark, base))
    real = F.when(~F.isnan("sample"), F.col("sample"))
    return s.groupBy("channel").agg(
        F.count_distinct("frame_id").alias("frames"), F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.isnan("sample"), 1)).alias("nan_samples"),
        F.min(real).alias("min_sample"), F.max(real).alias("max_sample"), F.avg(real).alias("mean_sample"))


def waveform_dominant_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per frame of finite samples, the strongest oscillation: cycles per frame and amplitude."""
    found = _frames(spark, base).select("frame_id", "channel", oscillation(F.col("payload"), F.col("width")).alias("found"))
    return found.where("found is not null").select("frame_id", "channel", "found.*")


WAVEFORM_REJECTS_SQL ="""SELECT frame_id, channel, width, CAST(octet_length(payload) AS INTEGER) AS bytes,
  'length not a multiple of width' AS reason
FROM (SELECT DISTINCT * FROM wave_frames)
WHERE payload IS NOT NULL AND (width NOT IN (4, 8) OR octet_length(payload) % width <> 0)"""
