"""Space tokenizer with the semantics of splitting a line at single spaces.

Cut at U+0020 only (tabs and other white space stay inside tokens), keep
empty pieces from leading or doubled spaces, drop trailing empty pieces.  A
line with no space is one token, so an empty line gives one empty token; a
line of only spaces gives none.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``line`` (NULL stays NULL)."""
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
