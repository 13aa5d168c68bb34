"""Readers and writers for the raw feed formats and relational stores.

Devices deliver CSV with a header, JSON Lines or Parquet. Inference is convenient for
exploration; production loads pass the declared schema so that a bad file cannot
change column types, and values that do not fit become null instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; surrounding spaces are kept, since stray spaces are data."""
    r = (spark.read.option("header", True).option("mode", "PERMISSIVE")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header that keeps surrounding spaces, so a round trip is exact."""
    (df.write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


# Written text must come back exactly. CSV has no null and no safe line break, so text is escaped:
# each of these characters becomes a backslash and a letter, and a null becomes \\N.
ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
EXACT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
EXACT_CSV = EXACT | {"header": True, "quoteAll": True, "escape": '"', "nullValue": "\\N",
                     "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Text files are several times smaller when compressed, but then each is read by one task, so their length is limited.
PACKED = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema])


def write_exact(df: DataFrame, path: str, file_format: str) -> str:
    """Compressed CSV or JSON files that ``read_exact`` turns back into the same rows. Every record is one
    line, and a large table becomes many files, which tasks share."""
    if file_format == "json":
        df.write.options(**EXACT, **PACKED, ignoreNullFields=False).json(path)
    else:
        def escaped(text):
            for plain, code in ESCAPES:
                text = F.replace(text, F.lit(plain), F.lit(code))
            return text
        _each_text(df, escaped).write.options(**EXACT_CSV, **PACKED).csv(path)
    return path


def read_exact(spark: SparkSession, path: str, schema: T.StructType, file_format: str) -> DataFrame:
    """Files of ``write_exact`` under their declared schema."""
    if file_format == "json":
        return spark.read.schema(schema).options(**EXACT).json(path)

    def unescaped(text):
        for plain, code in reversed(ESCAPES):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return text
    return _each_text(spark.read.schema(schema).options(**EXACT_CSV).csv(path), unescaped)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "csv") -> DataFrame:
    """Any of the three formats under an explicit schema."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    if file_format == "json":
        return read_json(spark, path, schema)
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown format {file_format!r}")


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a subquery (``(SELECT ...) AS t``). With a numeric or date
    partition column and its bounds, executors read disjoint ranges in parallel."""
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], mode: str = "append",
               batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Batch insert with bounded parallel connections."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(num_partitions))
    df.coalesce(num_partitions).write.jdbc(url, table, mode=mode, properties=props)
