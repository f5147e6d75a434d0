"""Browser, operating system and device labels for user-agent strings, for DataFrames and in SQL.

The rules are ordered case-sensitive substring tests; the first match wins. They are written once,
as SQL, so classification stays inside generated code and needs no Python worker either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
DIMENSIONS = ["browser", "os", "device"]

BROWSER_SQL = """CASE
    WHEN contains(agent, 'Edge/') THEN 'EDGE'
    WHEN contains(agent, 'OPR/') OR contains(agent, 'Opera') THEN 'OPERA'
    WHEN regexp_like(agent, 'MSIE [0-9]+[.]') THEN concat('IE', regexp_extract(agent, 'MSIE ([0-9]+)[.]', 1))
    WHEN contains(agent, 'Trident/7.0') THEN 'IE11'
    WHEN contains(agent, 'Firefox/') THEN 'FIREFOX'
    WHEN contains(agent, 'Chrome/') THEN 'CHROME'
    WHEN contains(agent, 'Mobile') AND contains(agent, 'Safari/') THEN 'MOBILE_SAFARI'
    WHEN contains(agent, 'Safari/') THEN 'SAFARI'
    ELSE 'UNKNOWN' END"""

# Operating-system rules in match order: (substring, label, device type).
SYSTEMS = [
    ("Windows NT 5.1", "WINDOWS_XP", "COMPUTER"),
    ("Windows NT 6.1", "WINDOWS_7", "COMPUTER"),
    ("Windows NT 6.2", "WINDOWS_8", "COMPUTER"),
    ("Windows NT 6.3", "WINDOWS_81", "COMPUTER"),
    ("Windows NT 10", "WINDOWS_10", "COMPUTER"),
    ("Android", "ANDROID", "MOBILE"),
    ("iPad", "IOS_TABLET", "TABLET"),
    ("iPhone", "IOS", "MOBILE"),
    ("Mac OS X", "MAC_OS_X", "COMPUTER"),
    ("Linux", "LINUX", "COMPUTER"),
]


def _first_match(label: int) -> str:
    rules = " ".join(f"WHEN contains(agent, '{rule[0]}') THEN '{rule[label]}'" for rule in SYSTEMS)
    return f"CASE {rules} ELSE '{UNKNOWN}' END"


LABELS_SQL = dict(zip(DIMENSIONS, (BROWSER_SQL, _first_match(1), _first_match(2))))


def has_agent(agent: Column) -> Column:
    """False for agents that give no classification: null, '' and a single space."""
    return agent.isNotNull() & ~agent.isin("", " ")


def with_user_agent(df: DataFrame, column: str = "user_agent") -> DataFrame:
    """Keep rows with a classifiable agent and add ``browser``, ``os`` and ``device``."""
    labels = {name: F.expr(sql.replace("(agent,", f"(`{column}`,")) for name, sql in LABELS_SQL.items()}
    return df.where(has_agent(F.col(column))).withColumns(labels)


def register_user_agent_function(spark: SparkSession, name: str = "user_agent_labels") -> None:
    """Offer the labels to SQL as a table function for any table's text column::

        SELECT v.id, l.device FROM visits v, LATERAL user_agent_labels(v.agent) l

    It gives one row with ``browser``, ``os`` and ``device``, or none where there is no agent.
    """
    labels = ", ".join(f"{sql} AS {label}" for label, sql in LABELS_SQL.items())
    columns = ", ".join(f"{label} STRING" for label in LABELS_SQL)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(agent STRING) RETURNS TABLE ({columns})
                  RETURN SELECT {labels} WHERE agent IS NOT NULL AND agent NOT IN ('', ' ')""")


def register_user_agent_view(df: DataFrame, name: str, column: str = "user_agent") -> None:
    """Expose the classification to SQL: a temporary view of ``df``'s rows with a classifiable
    agent plus ``browser``, ``os`` and ``device``; rows without an agent do not appear."""
    with_user_agent(df, column).createOrReplaceTempView(name)
