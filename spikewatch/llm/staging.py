"""Intermediate tables in the shared work folder.

A written table cuts lineage, so a lost executor costs a re-read and not a
re-computation, and its size on disk is known when the next step is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spikewatch.session import run_folder


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    With ``free_shuffles``, Spark deletes the shuffle files behind ``df`` as soon
    as it is written, and not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{name}")
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
