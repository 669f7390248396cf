"""Reading catalog and checksum-index JSON exports back into tables.

An export is one JSON object per file (url -> metadata, or checksum -> url),
as written by :func:`crawlcat.sources.sinks.write_json_object` or by any
tool that writes the same shape, or a folder of such files, as written by
:func:`crawlcat.sources.sinks.write_json_parts` for large tables.  A file that is absent, empty or not valid
JSON of that shape reads as an empty table, so a damaged export never stops
a run; the next ingest then rebuilds from what it finds.  Each file is one
document and is parsed by one task; the entries are exploded into rows
right after, so everything downstream is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_ENTRY = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("download_date", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

CATALOG_COLUMNS = "url string, filename string, download_date timestamp_ntz, checksum string, size_bytes bigint"
INDEX_COLUMNS = "checksum string, url string"


def _documents(spark: SparkSession, path: str) -> DataFrame | None:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """(url, filename, download_date, checksum, size_bytes) from a catalog export."""
    docs = _documents(spark, path)
    if docs is None:
        return spark.createDataFrame([], CATALOG_COLUMNS)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), CATALOG_ENTRY)).alias("m"))
    rows = parsed.select(F.explode("m").alias("url", "e"))
    return rows.select(
        "url",
        F.col("e.filename").alias("filename"),
        F.to_timestamp_ntz(F.col("e.download_date")).alias("download_date"),
        F.col("e.checksum").alias("checksum"),
        F.col("e.size_bytes").alias("size_bytes"),
    )


def read_checksum_index_json(spark: SparkSession, path: str) -> DataFrame:
    """(checksum, url) from a checksum-index export."""
    docs = _documents(spark, path)
    if docs is None:
        return spark.createDataFrame([], INDEX_COLUMNS)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), T.StringType())).alias("m"))
    return parsed.select(F.explode("m").alias("checksum", "url"))
