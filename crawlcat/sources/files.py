"""The file store read directly: listings and content digests of real files.

``binaryFile`` lists files with path, length and modification time; when
the ``content`` column is not selected Spark drops it from the scan's read
schema, so a listing reads no file bytes.  Digests of ordinary files come from
the native ``sha2``.  Files too large for one row are opened by the task and
hashed block by block.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest file read as one row (bytes); larger ones are hashed block by block.
MAX_ROW_BYTES = 1 << 28
_BLOCK_BYTES = 1 << 22


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)


def _with_names(df: DataFrame) -> DataFrame:
    segs = F.split(F.col("path"), "/")
    return df.withColumn("filename", F.element_at(segs, -1)).withColumn(
        "folder", F.element_at(segs, -2)
    )


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """(path, folder, filename, modification_time, length) of every file under ``root``."""
    listed = _scan(spark, root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length"
    )
    return _with_names(listed).select("path", "folder", "filename", "modification_time", "length")


def file_sha256(path: str) -> str:
    """SHA-256 hex of one file, read in blocks from the file system its path names."""
    uri = re.sub("^file:/+", "/", path).replace("s3a://", "s3://", 1)
    system, name = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
    digest = hashlib.sha256()
    with system.open_input_stream(name) as stream:
        while block := stream.read(_BLOCK_BYTES):
            digest.update(block)
    return digest.hexdigest()


def content_digest(spark: SparkSession, root: str, max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """SHA-256 hex of every file under ``root`` (path, length, modification_time, content_sha256)."""

    @F.pandas_udf("string")
    def in_blocks(paths: pd.Series) -> pd.Series:
        return paths.map(file_sha256)

    scan = _scan(spark, root).withColumnRenamed("modificationTime", "modification_time")
    listed = ("path", "length", "modification_time")
    small = scan.where(F.col("length") <= max_row_bytes).select(
        *listed, F.sha2("content", 256).alias("content_sha256")
    )
    large = scan.where(F.col("length") > max_row_bytes).select(*listed, in_blocks("path").alias("content_sha256"))
    return small.unionByName(large)
