"""Reading the input tables, and the text layouts the jobs accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Each line of a file, or of every file in a folder, as ``(value)``."""
    return spark.read.text(path)


def read_lines_with_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with the name of the file they came from: ``(file_name, line)``."""
    return (spark.read.text(path)
            .select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
                    F.col("value").alias("line")))


def read_positional(spark: SparkSession, path: str | list[str], names: list[str],
                    sep: str = ",", limit: int = -1) -> DataFrame:
    """Unquoted delimited lines as named string columns by position.

    Lines may be short or long: a missing field is null and fields past ``names`` are ignored
    (``limit`` > 0 keeps the rest of the line in the last field instead).
    """
    from feedworks.functions.fields import field, split_fields

    fields = split_fields(F.col("value"), sep, limit)
    return spark.read.text(path).select(*[field(fields, i).alias(n) for i, n in enumerate(names)])


def read_delimited(spark: SparkSession, path: str | list[str], schema: str, sep: str = ",",
                   header: bool = False, quote: str = '"', escape: str = '"') -> DataFrame:
    """A delimited table with quoting (CSV or TSV) under an explicit schema.

    Every column is read as text first and then cast with ``try_cast``, so a stray ``NA`` in a
    numeric column becomes null instead of failing the job. Text has no nulls: an empty field
    of a string column reads as ``''`` (Spark's CSV reader would return null).
    """
    columns = StructType.fromDDL(schema)
    names, types = columns.names, [c.dataType.simpleString() for c in columns]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    raw = (spark.read.schema(text_schema)
           .option("sep", sep).option("header", header).option("quote", quote)
           .option("escape", escape).option("emptyValue", "").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    return raw.select([
        (F.coalesce(F.col(n), F.lit("")) if t == "string"
         else F.expr(f"try_cast(`{n}` as {t})")).alias(n)
        for n, t in zip(names, types)])
