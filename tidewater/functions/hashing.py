"""The 32-bit string hash over UTF-16 code units, as a SQL function.

h = 0; for each UTF-16 code unit u: h = 31*h + u (mod 2^32); read as signed.
Built from Spark expressions (UTF-16 encoding, hex digits, a fold with
``aggregate``), so it runs inside whole-stage code generation and can be
registered as a SQL function that any query or DataFrame can call.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SQL_NAME = "string_hash32"

# SQL body of the function; `s` is its argument.
_BODY = (
    "CASE WHEN s IS NULL THEN NULL WHEN length(s) = 0 THEN 0 ELSE "
    "CAST(aggregate("
    "  sequence(0, CAST(length(hex(encode(s, 'UTF-16BE'))) / 4 AS INT) - 1),"
    "  CAST(0 AS BIGINT),"
    "  (h, i) -> pmod(31 * h + CAST(conv(substr(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT),"
    "                 4294967296),"
    "  h -> CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END"
    ") AS INT) END"
)


def register_string_hash(spark: SparkSession, name: str = SQL_NAME) -> str:
    """Register the hash as a temporary SQL function and return its name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {_BODY}")
    return name


def string_hash(col: Column | str) -> Column:
    """Column form of the same hash, for DataFrame code."""
    c = F.col(col) if isinstance(col, str) else col
    hx = F.hex(F.encode(c, "UTF-16BE"))
    units = (F.length(hx) / 4).cast("int")
    modulus = F.lit(4294967296)
    folded = F.aggregate(
        F.sequence(F.lit(0), units - 1),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(F.substr(hx, i * 4 + 1, F.lit(4)), 16, 10).cast("long"), modulus),
        lambda h: F.when(h >= F.lit(2147483648), h - modulus).otherwise(h),
    )
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(F.length(c) == 0, F.lit(0))
            .otherwise(folded.cast("int")))
