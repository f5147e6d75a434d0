"""Exporting a DataFrame into an existing relational table over JDBC.

Two modes, both append-only (the target is never dropped or truncated):

* :func:`export_append` -- each of ``writers`` tasks inserts its share of the rows and commits
  on its own, so a failure part-way can leave some rows in the target;
* :func:`export_staged` -- rows go to a staging table first (cleared, then loaded by Spark),
  and one transaction then copies them into the target, so the target receives every row or
  none.

Credentials come from a file or an environment variable, never from code.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def credentials(user: str, password_file: str | None = None,
                password_env: str | None = None) -> dict[str, str]:
    """JDBC connection properties with the password read from a file or the environment."""
    if password_file:
        with open(password_file, encoding="utf-8") as handle:
            password = handle.read().strip()
    elif password_env:
        password = os.environ[password_env]
    else:
        raise ValueError("give password_file or password_env")
    return {"user": user, "password": password}


def export_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  writers: int = 2, driver: str | None = None, batch_size: int = 1000) -> None:
    """Insert the rows of ``df`` into the existing ``table`` with ``writers`` parallel tasks."""
    props = dict(properties, batchsize=str(batch_size))
    if driver:
        props["driver"] = driver
    df.coalesce(writers).write.option("numPartitions", writers).jdbc(
        url, table, mode="append", properties=props)


def export_staged(df: DataFrame, url: str, table: str, staging: str,
                  properties: dict[str, str], run_in_transaction: Callable[[Sequence[str]], None],
                  writers: int = 2, driver: str | None = None, batch_size: int = 1000) -> None:
    """Load ``staging`` (cleared first, same columns as the target), then publish it to
    ``table`` with one ``INSERT ... SELECT`` in a single transaction.

    ``run_in_transaction`` executes the given statements in one transaction on a connection of
    the caller's choosing and rolls back on any error; Spark's own JDBC writer commits each
    task separately, so the one-step publish cannot go through it. If loading the staging
    table fails, nothing is published and the target is unchanged.
    """
    props = dict(properties, batchsize=str(batch_size))
    if driver:
        props["driver"] = driver
    (df.coalesce(writers).write.option("numPartitions", writers).option("truncate", "true")
     .jdbc(url, staging, mode="overwrite", properties=props))
    columns = ", ".join(df.columns)
    run_in_transaction([f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"])
