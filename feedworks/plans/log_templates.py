"""The message patterns behind a log, with their variable parts masked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sources.tables import read_table

VARIABLE = "<*>"
_GAP = " \t\n\r\f"


def log_templates(lines: DataFrame, least_share: int = 10, least_lines: int = 2) -> DataFrame:
    """One row per message pattern: ``template``, the ``lines`` that have it and in how many ``files``.

    Lines are compared with those of as many words. A word is part of the pattern if one in
    ``least_share`` of these lines, and at least ``least_lines``, have it at that place; others become
    ``<*>``. So at most ``least_share`` words a place are kept, and each line looks its own up in
    one small row per number of words, however long the log is.
    """
    text = F.btrim("line", F.lit(_GAP))
    words = lines.where(text != "").select("file_name", F.split(text, f"[{_GAP}]+").alias("words")).withColumn(
        "n", F.size("words"))
    counted = words.select("n", F.posexplode("words").alias("place", "word")).groupBy("n", "place", "word").agg(
        F.count(F.lit(1)).alias("times"))
    totals = words.groupBy("n").agg(F.count(F.lit(1)).alias("total"))
    common = counted.where(F.col("times") >= least_lines).join(totals, "n").where(
        F.col("times") * least_share >= F.col("total"))
    fixed = common.groupBy("n").agg(F.collect_set(F.struct("place", "word")).alias("fixed"))
    by_place = F.expr("""transform(sequence(0, n - 1), place ->
        transform(filter(fixed, f -> f.place = place), f -> f.word))""")
    fixed = fixed.select("n", by_place.alias("fixed"))
    template = F.expr(f"""array_join(transform(words, (word, place) ->
        CASE WHEN array_contains(fixed[place], word) THEN word ELSE '{VARIABLE}' END), ' ')""")
    return words.join(fixed, "n", "left").select("file_name", template.alias("template")).groupBy(
        "template", "file_name").agg(F.count(F.lit(1)).alias("lines")).groupBy("template").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"))


def log_templates_job(spark: SparkSession, tables: str) -> DataFrame:
    return log_templates(read_table(spark, tables, "log_lines"))
