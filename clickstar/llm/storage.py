"""Intermediate tables written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstar.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    It cuts the lineage, so a lost executor costs no recomputation of what came before, and jobs
    that read a table several times compute it once.
    """
    path = f"{fresh_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
