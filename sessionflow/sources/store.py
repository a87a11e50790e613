"""Parquet tables that jobs maintain in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Write options for tables whose values may reach megabytes and repeat each other. By default Parquet looks at sizes after
# 100 to 10,000 rows only, which then are all in memory; and readers hold thousands of rows of a row group at once.
# Statistics keep the least and greatest value of every row group whole until the file is closed, and a dictionary another copy.
LARGE_VALUES = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.block.size": str(2 << 20),
    "parquet.column.statistics.enabled#value": "false",
    "parquet.enable.dictionary#value": "false",
}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write has finished, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent().toString()) for f in found or [])


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, which plans may scan often at little cost."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    ``df`` may read the table it replaces: it is first written to a staging
    folder beside the table (which also cuts its lineage), and the staged
    rows then overwrite the matching partitions. The folder is removed at the end.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    stage = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    stage.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(stage, True)
