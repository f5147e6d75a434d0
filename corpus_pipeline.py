"""From crawled documents to packed training batches, stage by stage.

Every stage reads what the one before it wrote, so a failed run resumes at a stage's edge and
each decision takes effect on all that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import stored, table
from feedworks.llm.contamination import remove_contaminated
from feedworks.llm.near_duplicates import keep_one_per_class
from feedworks.llm.packing import pack
from feedworks.llm.repeated_lines import drop_repeated_lines
from feedworks.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share; a document keeps its place even if little is left."""
    return drop_repeated_lines(docs).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents left to padded batches; those left without a word are in none."""
    return pack(docs.where(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))))


STAGES = [("toxicity", toxicity), ("line dedup", line_dedup), ("near duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
