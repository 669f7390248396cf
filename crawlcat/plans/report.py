"""Catalog summary report and catalog/index exports.

A catalog row counts for a seed category when the category code occurs in
its lower-cased file name (a substring test, so a file can count for several
categories or none).  The totals cover every catalog row and are therefore
not the sum of the per-category figures.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlcat.config import DEFAULT_AS_OF
from crawlcat.functions.text import iso_timestamp, megabytes
from crawlcat.operators import listings as LS
from crawlcat.operators.classify import contains_join
from crawlcat.session import materialize, scratch_path
from crawlcat.sources import sinks
from crawlcat.sources.tables import read_table

RULE = "=" * 60
TITLE = "Download Catalog Summary Report"


def _seed_categories(listings: DataFrame) -> DataFrame:
    seeds = LS.hub_seeds(listings)
    return seeds.select("category", "category_rank").distinct()


def contains_pairs(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """(url, category, size_bytes) for every category code inside a file name.

    File names and categories meet by a shared character n-gram.
    """
    names = catalog.select("url", "size_bytes", F.lower("filename").alias("_name"))
    return contains_join(names, "_name", categories.select("category"), "category").select(
        "url", "category", "size_bytes"
    )


def category_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (catalog row, seed category) pair where the code is in the file name."""
    catalog = read_table(spark, data_dir, "catalog_entries")
    return contains_pairs(catalog, _seed_categories(read_table(spark, data_dir, "listings")))


def summary(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seed category files/bytes/mb (zeros kept) plus a totals row (category null)."""
    cats = _seed_categories(listings)
    per_cat = (
        contains_pairs(catalog, cats)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    rows = cats.join(per_cat, "category", "left").select(
        "category",
        "category_rank",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )
    totals = catalog.agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes")
    ).select(
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("category_rank"),
        F.col("files").cast("long"),
        F.col("bytes").cast("long"),
    )
    return rows.unionByName(totals).withColumn("mb", megabytes(F.col("bytes")))


def category_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, report_dir: str | None = None
) -> DataFrame:
    """Files and megabytes per seed category matched by file name, plus catalog totals.

    The same figures are written as the text report of :func:`write_report`.
    """
    rows = materialize(
        summary(read_table(spark, data_dir, "catalog_entries"), read_table(spark, data_dir, "listings"))
    )
    save_report(spark, rows, as_of, report_dir)
    return rows.select("category", "files", "bytes", "mb")


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and size over all catalog rows."""
    catalog = read_table(spark, data_dir, "catalog_entries")
    return catalog.agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    ).withColumn("mb", megabytes(F.col("bytes")))


def report_lines(spark: SparkSession, rows: DataFrame, as_of: datetime) -> DataFrame:
    """The text report as (line_no, line), seed categories in rank order."""
    cats = rows.where(F.col("category").isNotNull())
    n_cats = cats.count()
    head = [RULE, TITLE, f"Generated: {as_of:%Y-%m-%d %H:%M:%S}", RULE, ""]
    header = spark.createDataFrame(list(enumerate(head, start=1)), "line_no int, line string")
    body = cats.select(
        (F.lit(len(head)) + F.col("category_rank")).cast("int").alias("line_no"),
        F.concat(
            F.upper("category"), F.lit(": "), F.col("files").cast("string"), F.lit(" files ("),
            F.col("mb").cast("string"), F.lit(" MB)"),
        ).alias("line"),
    )
    start = len(head) + n_cats
    totals = rows.where(F.col("category").isNull())
    footer = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(start + 1).alias("line_no"), F.lit("").alias("line")),
                F.struct(
                    F.lit(start + 2).alias("line_no"),
                    F.concat(F.lit("Total files: "), F.col("files").cast("string")).alias("line"),
                ),
                F.struct(
                    F.lit(start + 3).alias("line_no"),
                    F.concat(F.lit("Total size: "), F.col("mb").cast("string"), F.lit(" MB")).alias("line"),
                ),
                F.struct(F.lit(start + 4).alias("line_no"), F.lit(RULE).alias("line")),
            )
        ).alias("l")
    ).select(F.col("l.line_no").cast("int").alias("line_no"), F.col("l.line").alias("line"))
    return header.unionByName(body).unionByName(footer)


def report_file_name(as_of: datetime) -> str:
    return f"report_{as_of:%Y%m%d_%H%M%S}.txt"


def write_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    report_dir: str | None = None,
) -> DataFrame:
    """Render the summary report, write it as report_<as_of>.txt, return its lines."""
    rows = summary(
        read_table(spark, data_dir, "catalog_entries"), read_table(spark, data_dir, "listings")
    )
    return save_report(spark, rows, as_of, report_dir)


def save_report(spark: SparkSession, rows: DataFrame, as_of: datetime, report_dir: str | None) -> DataFrame:
    """Write summary rows as report_<as_of>.txt (in a new work folder by default); return the lines."""
    lines = report_lines(spark, rows, as_of)
    folder = report_dir or scratch_path(spark, "reports")
    sinks.write_single_text_file(lines, ["line_no"], "line", f"{folder}/{report_file_name(as_of)}")
    return lines


def catalog_value(catalog: DataFrame):
    """The exported metadata of one catalog row."""
    return F.struct(
        F.col("filename"),
        iso_timestamp(F.col("download_date")).alias("download_date"),
        F.col("checksum"),
        F.col("size_bytes"),
    )


def write_catalog(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """The catalog as one key-sorted JSON document (url -> metadata).

    With ``target`` the document is also published atomically as a file.
    """
    catalog = read_table(spark, data_dir, "catalog_entries")
    if target is not None:
        sinks.write_json_object(catalog, "url", catalog_value(catalog), target)
    return sinks.json_document(catalog, "url", catalog_value(catalog))


def write_checksum_index(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """The checksum index as one key-sorted JSON document (checksum -> url)."""
    index = read_table(spark, data_dir, "checksum_index")
    if target is not None:
        sinks.write_json_object(index, "checksum", F.col("url"), target)
    return sinks.json_document(index, "checksum", F.col("url"))


EXPORT_ROWS_PER_FILE = 1_000_000


def write_sorted_lines(
    documents: dict[str, tuple[DataFrame, str]], target: str, rows_per_file: int = EXPORT_ROWS_PER_FILE
) -> str:
    """Write each document's rows as JSON lines, sorted by its key column, over several files.

    ``documents`` maps a name to (rows, key column).  File order is key order.
    All documents appear at ``target`` with one rename, or none does.
    """
    staging = f"{target}.staging-{uuid.uuid4().hex[:8]}"
    for name, (rows, key) in documents.items():
        files = max(2, -(-rows.count() // rows_per_file))
        line = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        rows.repartitionByRange(files, key).sortWithinPartitions(key).select(line).write.text(f"{staging}/{name}")
    sinks.publish_folder(rows.sparkSession, staging, target)
    return target


def read_sorted_lines(spark: SparkSession, target: str, name: str, key: str) -> DataFrame:
    """(document, key, position, line) of one document; positions run on from file to file."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    lines = spark.read.text(f"{target}/{name}").select(
        part.alias("part"), F.get_json_object("value", f"$.{key}").alias("key"), F.col("value").alias("line")
    )
    # One row per file, each file of bounded size.
    sizes = lines.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    in_file = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return lines.withColumn("in_file", in_file).join(F.broadcast(starts), "part").select(
        F.lit(name).alias("document"), "key", (F.col("start") + F.col("in_file")).alias("position"), "line"
    )


def sorted_export(spark: SparkSession, data_dir: str, *, target: str | None = None) -> DataFrame:
    """Catalog and checksum index published together as key-sorted JSON lines, read back."""
    catalog = read_table(spark, data_dir, "catalog_entries").select(
        "url", "filename", iso_timestamp(F.col("download_date")).alias("download_date"), "checksum", "size_bytes"
    )
    index = read_table(spark, data_dir, "checksum_index").select("checksum", "url")
    target = write_sorted_lines(
        {"catalog": (catalog, "url"), "index": (index, "checksum")}, target or scratch_path(spark, "export")
    )
    return read_sorted_lines(spark, target, "catalog", "url").unionByName(
        read_sorted_lines(spark, target, "index", "checksum")
    )


# -- reference SQL (DuckDB, tables registered as views under their names) ---------

_SEED_CATEGORIES_SQL = """
WITH cats AS (
  SELECT lower(trim(category)) AS category, min(seed_rank) AS first_rank
  FROM listings WHERE layout = 'hub' AND active GROUP BY 1
)
"""

CATEGORY_CONTAINS_SQL = _SEED_CATEGORIES_SQL + """
SELECT c.url, k.category, c.size_bytes
FROM catalog_entries c JOIN cats k ON contains(lower(c.filename), k.category)
"""

CATEGORY_REPORT_SQL = _SEED_CATEGORIES_SQL + """
, per AS (
  SELECT k.category, count(c.url) AS files, coalesce(sum(c.size_bytes), 0) AS bytes
  FROM cats k LEFT JOIN catalog_entries c ON contains(lower(c.filename), k.category)
  GROUP BY k.category
), tot AS (
  SELECT NULL AS category, count(*) AS files, coalesce(sum(size_bytes), 0) AS bytes
  FROM catalog_entries
), rows AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
SELECT category, files, bytes,
       round_even(CAST(bytes AS DECIMAL(38, 10)) / 1048576, 2)::DECIMAL(20, 2) AS mb
FROM rows
"""

REPORT_TOTALS_SQL = """
SELECT count(*) AS files, coalesce(sum(size_bytes), 0) AS bytes,
       round_even(CAST(coalesce(sum(size_bytes), 0) AS DECIMAL(38, 10)) / 1048576, 2)::DECIMAL(20, 2) AS mb
FROM catalog_entries
"""
