"""Strict text-to-integer parsing, JVM-side.

A field is an integer when, after removing surrounding U+0020 spaces, it is
an optional sign followed by ASCII digits and fits the target type.  Spark's
own cast is more lenient (it also trims tabs and other control characters),
so the shape is checked first and the cast only bounds the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_int(field: Column, type_name: str = "int") -> Column:
    """``field`` as INT (or ``type_name``) when it is a plain base-10 integer in range, else NULL."""
    t = F.trim(field)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))
