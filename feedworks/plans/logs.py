"""Application and access log lines: token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import tokens
from feedworks.operators.longest import longest_token
from feedworks.operators.topk import top_frequent
from feedworks.sources.tables import read_table


def longest_word(lines: DataFrame, column: str = "line") -> DataFrame:
    """The longest token in UTF-8 bytes, smallest in code point order on a tie."""
    return longest_token(lines, column)


def top_words(lines: DataFrame, k: int = 20, column: str = "line") -> DataFrame:
    """The ``k`` most frequent tokens, ties by token (code point order)."""
    words = lines.select(F.explode(tokens(F.col(column))).alias("word"))
    return top_frequent(words, "word", k)


# An access-log line: '<ip> - - [dd/Mon/yyyy:HH:mm:ss zone] "<request>" <status> <bytes>'.
ACCESS_LINE = r'^\S+ \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}):[^\]]*\] "[^"]*" (\d{3}) (\d+|-)'


def access_log_status_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Requests and bytes sent per day and HTTP status over the access-log lines; other
    lines are ignored. A '-' size counts as 0, and impossible dates share a null day."""
    day, status, size = (F.regexp_extract(column, ACCESS_LINE, i) for i in (1, 2, 3))
    rows = lines.select(F.try_to_date(day, "dd/MMM/yyyy").cast("string").alias("day"), status.alias("status"),
                        F.coalesce(size.try_cast("long"), F.lit(0)).alias("bytes"))
    return (rows.where(F.col("status") != "")
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def access_log_status_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return access_log_status_counts(read_table(spark, tables, "log_lines"))


def longest_word_job(spark: SparkSession, tables: str) -> DataFrame:
    return longest_word(read_table(spark, tables, "log_lines"))


def top_words_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_words(read_table(spark, tables, "log_lines"))
