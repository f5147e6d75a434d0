"""A stored table of parsed log lines, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.numbers import has_text
from feedworks.session import cut_lineage, run_folder
from feedworks.sources.stored import replace_table
from feedworks.sources.tables import read_table

# ip - - [dd/Mon/yyyy:HH:mm:ss +hhmm] "method path protocol" status bytes
ACCESS_FORM = r'\A\S+ - - \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:[0-5]\d [+-]\d{2}[0-5]\d\] "\S+ \S+ \S+" \d{3} (\d+|-)\z'
# yyyy-MM-dd HH:mm:ss,SSS level [component] message
APPLICATION_FORM = r"(?s)\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d,\d{3} \S+ \[\S+\] .+\z"
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
COLUMNS = ["file_name", "line_no", "kind", "logged_at", "ip", "method", "path", "status", "bytes",
           "level", "component", "message"]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the parts of access and application lines as columns and ``logged_at`` in UTC.

    A line in neither form, or without a real date and time, has a null ``kind``. One carriage
    return at the end of a line is ignored. No time zone of the session is involved.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    form = F.when(F.regexp_like(text, F.lit(ACCESS_FORM)), "access").when(
        F.regexp_like(text, F.lit(APPLICATION_FORM)), "application")
    # Only an application line's message, the fifth part, may hold spaces.
    split = lines.withColumn("form", form).withColumn(
        "parts", F.when(F.col("form") == "access", F.split(text, " ")).otherwise(F.split(text, " ", 5)))

    def part(kind: str, i: int) -> F.Column:
        return F.when(F.col("form") == kind, F.get("parts", F.lit(i)))

    def number(value: F.Column, at: int, size: int) -> F.Column:
        return F.substring(value, at, size).try_cast("int")

    stamp, day, time = part("access", 3), part("application", 0), part("application", 1)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(stamp, 5, 3)).cast("int")
    zone = F.substring(part("access", 4), 1, 5).try_cast("int")
    ahead = F.make_dt_interval(mins=(F.signum(zone) * (F.floor(F.abs(zone) / 100) * 60 + F.abs(zone) % 100)).cast("int"))
    requested = F.try_make_timestamp_ntz(number(stamp, 9, 4), month, number(stamp, 2, 2), number(stamp, 14, 2),
                                         number(stamp, 17, 2), number(stamp, 20, 2)) - ahead
    seconds = F.translate(F.substring(time, 7, 6), ",", ".").try_cast("decimal(8,6)")
    written = F.try_make_timestamp_ntz(number(day, 1, 4), number(day, 6, 2), number(day, 9, 2), number(time, 1, 2),
                                       number(time, 4, 2), seconds)
    component = part("application", 3)
    return split.withColumn("logged_at", F.coalesce(requested, written)).select(
        "file_name", "line_no", F.when(F.col("logged_at").isNotNull(), F.col("form")).alias("kind"), "logged_at",
        part("access", 0).alias("ip"), F.substring(part("access", 5), 2, 1 << 30).alias("method"),
        part("access", 6).alias("path"), part("access", 8).try_cast("int").alias("status"),
        part("access", 9).try_cast("long").alias("bytes"), part("application", 2).alias("level"),
        F.substring(component, F.lit(2), F.length(component) - 2).alias("component"),
        part("application", 4).alias("message"), "line")


def load_log_table(lines: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Store parsed lines at ``path`` by day and all others, unchanged, at ``quarantine_path``;
    both replace what an earlier run left. Lines of white space only are dropped. Returns the table."""
    # Saved once: a filter on the parsed columns would parse every line again, part by part.
    parsed = cut_lineage(parse_log_lines(lines))
    table = parsed.where(F.col("kind").isNotNull()).select(*COLUMNS, F.to_date("logged_at").alias("day"))
    replace_table(table, path, ["day"])
    replace_table(parsed.where(F.col("kind").isNull() & has_text(F.col("line"))).select("file_name", "line_no", "line"),
                  quarantine_path)
    return lines.sparkSession.read.schema(table.schema).parquet(path).select(*COLUMNS)


def log_table_load_job(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "log_table")
    return load_log_table(read_table(spark, tables, "log_lines"), f"{folder}/lines", f"{folder}/quarantine")
