"""Stage tables: a result written once to the shared checkpoint folder and read back.

Writing cuts the lineage with files that outlive a lost executor. The folder is new for each
call and is removed when the session's JVM ends, so a lazily read result stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import scratch_path


def stage_table(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write `df` as Parquet below the checkpoint folder and return the stored table. For large tables
    `zstd` saves disk at some cost in time."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
