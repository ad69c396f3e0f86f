"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfspark.session import work_dir


def new_folder(spark, name: str) -> str:
    """The path of a folder under the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps read the files instead of recomputing the lineage, also after
    an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
