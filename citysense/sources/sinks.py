"""Writers and table maintenance for Parquet tables.

Plain Parquet folders have no transactions, so jobs that replace data either
overwrite only the partitions they recompute (dynamic partition overwrite) or
write a complete new version next to the old one and hand back its path.
Writers default to refusing an existing path; the replacing and deleting helpers
are meant for tables the calling job created itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", mode: str = "errorifexists") -> str:
    df.write.mode(mode).option("compression", compression).parquet(path)
    return path


def by_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition value together, so few files result; adaptive
    execution spreads a large partition over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in by])


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists",
                      max_records_per_file: int = 5_000_000, compression: str = "zstd") -> str:
    """Columnar files in a directory per partition value, e.g. year=2025/month=3.

    Rows are clustered by the partition columns first so each task writes few files."""
    (by_partition(df, by)
     .write.mode(mode).partitionBy(*by)
     .option("maxRecordsPerFile", max_records_per_file)
     .option("compression", compression)
     .parquet(path))
    return path


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str],
                         max_records_per_file: int = 5_000_000) -> str:
    """Replace exactly the partitions present in ``df``; others stay untouched. For
    tables the calling job created."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (by_partition(df, by)
         .write.mode("overwrite").partitionBy(*by)
         .option("maxRecordsPerFile", max_records_per_file)
         .parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    return path


TARGET_FILE_BYTES = 256 << 20


def files_for(df: DataFrame, file_bytes: int = TARGET_FILE_BYTES, file_records: int = 2_000_000) -> int:
    """How many files of about this size the table needs, by the size of the files it is read from,
    or by its rows if it doesn't come from files."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 1 << 60:  # not known
        return max(1, -(-df.count() // file_records))
    return max(1, -(-size // file_bytes))


def compact_clustered(df: DataFrame, path: str, cluster_by: Sequence[str],
                      target_files: int | None = None, max_records_per_file: int = 2_000_000) -> str:
    """Rewrite a table compacted and clustered: rows range-partitioned and sorted by
    ``cluster_by`` so Parquet min/max statistics prune scans on those columns, with
    as many files as the table's size needs and a bounded number of records in each.
    Each task sorts about one file's rows, so its memory doesn't grow with the table."""
    # Ranges are estimated, so they are planned to fill two thirds of a file: few then spill into a second, small one.
    n = target_files or max(files_for(df), -(-3 * df.count() // (2 * max_records_per_file)))
    (df.repartitionByRange(n, *[F.col(c) for c in cluster_by])
     .sortWithinPartitions(*cluster_by)
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file)
     .parquet(path))
    return path


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def delete_expired_partitions(spark: SparkSession, path: str, date_col: str, keep_from,
                              drop_undated: bool = True) -> list[str]:
    """Remove whole date partitions older than ``keep_from`` from a date-partitioned table
    that the calling job created.

    Partition folders are enumerated through Hadoop's FileSystem API so this works on
    any shared store; only folders named ``<date_col>=<date>`` are touched. The
    partition of rows without a date is removed too unless ``drop_undated`` is false."""
    import datetime as dt

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    removed = []
    if not fs.exists(root):
        return removed
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{date_col}="):
            continue
        value = name.split("=", 1)[1]
        if value == NULL_PARTITION:
            if drop_undated:
                fs.delete(status.getPath(), True)
                removed.append(value)
            continue
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < keep_from:
            fs.delete(status.getPath(), True)
            removed.append(value)
    return removed
