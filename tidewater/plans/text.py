"""Jobs over lines of text files (``text_lines``: line_id, path, line).

Tokens are cut at single spaces with the rules of
:func:`tidewater.functions.tokens.space_tokens`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.tokens import space_tokens
from tidewater.operators.ranking import top_n
from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, block_width, numeric_scan
from tidewater.sources.tables import read_table

# Schema of plain text files read line by line.
LINE_SCHEMA = StructType([StructField("value", StringType())])


def read_text_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Text files as lines, with the fixed one-column schema ``value STRING``."""
    return spark.read.schema(LINE_SCHEMA).text(paths)


def tokens_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token: the line's other columns, ``pos`` and ``word``."""
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(space_tokens(F.col(line_col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every token over all lines (partial counts per task, then one shuffle)."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count every space-separated token over all lines."""
    return count_words(read_table(spark, base, "text_lines").select("line"))


def running_word_count(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every token occurrence, how often its word has been seen so far in (line_id, pos) order.

    A very common word is split over blocks of line ids by the blocked scan.
    """
    lines = read_table(spark, base, "text_lines").select("line_id", "line")
    width = block_width(lines, F.col("line_id"), rows_per_block)
    s = numeric_scan(tokens_of(lines), ["word"], ["line_id", "pos"], [Scan("cnt", "count", F.lit(1))],
                     rows_per_block=rows_per_block, width=width)
    return s.select("line_id", "pos", "word", "cnt")


def lateral_split(spark: SparkSession, base: str) -> DataFrame:
    """Table function: (word, length) per token of each line; lines with no token vanish."""
    t = tokens_of(read_table(spark, base, "text_lines").select("line_id", "line"))
    return t.select("line_id", "pos", "word", F.length("word").alias("len"))


def lateral_split_outer(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`lateral_split` with renamed outputs; lines with no token stay once with NULL fields."""
    lines = read_table(spark, base, "text_lines").select("line_id", "line")
    t = lines.select("line_id", F.posexplode_outer(space_tokens(F.col("line"))).alias("pos", "new_word"))
    return t.select("line_id", F.col("pos").cast("int"), "new_word", F.length("new_word").alias("new_length"))


def register_split_function(spark: SparkSession, name: str = "split_words") -> str:
    """Register a SQL table function ``name(line)`` returning (word, length) rows, for LATERAL use."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        def eval(self, line: str):
            if line is None:
                return
            stripped = line.rstrip(" ")
            if line and not stripped:
                return
            for w in (stripped.split(" ") if line else [""]):
                yield w, len(w)

    spark.udtf.register(name, SplitWords)
    return name


def top_words_per_file(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The three most frequent non-empty words of each file (count desc, then word)."""
    t = tokens_of(read_table(spark, base, "text_lines").select("path", "line")).where(F.col("word") != "")
    counts = t.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    r = top_n(counts, ["path"], [F.col("cnt").desc(), F.col("word").asc()], n, "rnk")
    return r.select("path", F.col("rnk").cast("int"), "word", "cnt")


_TOK = """WITH t AS (
  SELECT line_id, path, line,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
u AS (SELECT line_id, path, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t)
"""

WORD_COUNT_SQL = _TOK + "SELECT word, count(*) AS cnt FROM u GROUP BY word"

RUNNING_WORD_COUNT_SQL = _TOK + """SELECT line_id, pos, word,
  count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM u"""

LATERAL_SPLIT_SQL = _TOK + "SELECT line_id, pos, word, CAST(length(word) AS INTEGER) AS len FROM u"

LATERAL_SPLIT_OUTER_SQL = _TOK + """SELECT line_id, pos, word AS new_word, CAST(length(word) AS INTEGER) AS new_length FROM u
UNION ALL SELECT line_id, NULL, NULL, NULL FROM t WHERE len(toks) = 0"""

TOP_WORDS_PER_FILE_SQL = _TOK + """, c AS (SELECT path, word, count(*) AS cnt FROM u WHERE word <> '' GROUP BY path, word)
SELECT path, CAST(rnk AS INTEGER) AS rnk, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rnk FROM c) WHERE rnk <= 3"""
