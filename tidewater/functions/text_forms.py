"""Fixed text renderings of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def reading_line(id_col: Column, ts_col: Column, vc_col: Column) -> Column:
    """'id,ts,vc' with decimal integers; a NULL level is an empty field."""
    return F.concat_ws(",", F.coalesce(id_col, F.lit("")), _num(ts_col), _num(vc_col))


def _or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def double_text(x: Column) -> Column:
    """Decimal text of a double that reads back as the same double; NaN as NaN.

    Spark's double-to-string cast prints the shortest text that round-trips.
    """
    return F.when(F.isnan(x), F.lit("NaN")).otherwise(x.cast("string"))


def traffic_text(user_id: Column, city_id: Column, traffic_time: Column, traffic: Column) -> Column:
    """The traffic record's text form, 'TrafficData{userId=U, cityId=C, trafficTime=T, traffic=X}'."""
    return F.concat(
        F.lit("TrafficData{userId="), _or_null(user_id),
        F.lit(", cityId="), _or_null(city_id),
        F.lit(", trafficTime="), _or_null(traffic_time),
        F.lit(", traffic="), F.coalesce(double_text(traffic), F.lit("null")),
        F.lit("}"),
    )


def utc_hour_folder(ts: Column) -> Column:
    """'yyyy-MM-dd HH' of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH")


def format_millis(ms: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS", zone: str = "UTC") -> Column:
    """Epoch milliseconds as text in a named time zone, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(F.timestamp_millis(ms), F.current_timezone())
    return F.date_format(F.from_utc_timestamp(utc_wall, zone), pattern)
