"""Sources: N-Quads dump text files and the parquet tables of a crawl.

Text dumps are read with a fixed one-column schema (``value``); Spark picks the codec by file
suffix, so ``.nq`` and ``.nq.gz`` read alike. A gzip file is not splittable and becomes one task,
so ``read_dump_text`` can spread the lines over more tasks before the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path`` (plain or compressed): ``value``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LINE_SCHEMA).text(paths)


def read_dump_text(
    spark: SparkSession, path: str | list[str], partitions: int | None = None
) -> DataFrame:
    """Dump lines with the file each came from: ``dump_file``, ``value``.

    ``partitions`` spreads lines of unsplittable (gzip) files over that many tasks; without it,
    lines are spread only when the files give fewer tasks than the cluster has cores.
    """
    df = read_text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("dump_file"), "value"
    )
    if partitions:
        return df.repartition(partitions)
    return spread_lines(df)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_lines(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Deal rows out over at least ``min_tasks`` tasks when the scan yields fewer.

    Parsing a line costs far more than moving it, so a dump held in few row groups or gzip files
    is spread before the parse. A dump of many files already gives every core a split and is
    left as it is: no shuffle is added at scale.

    Rows go by their number, since a plain ``repartition`` sorts all rows of a task first.
    """
    target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, F.monotonically_increasing_id())
    return df


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dump lines: ``dump_file, line_no, value`` (``landed_at`` is for streaming)."""
    lines = read_table(spark, tables_dir, "nq_lines").select("dump_file", "line_no", "value")
    return spread_lines(lines)


def quad_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed quad store: ``subject, predicate, object, graph`` terms."""
    return read_table(spark, tables_dir, "quad_store").select(
        "subject", "predicate", "object", "graph"
    )


def crawl_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawler's fetch log, one row per attempt; rows logged twice are dropped."""
    return read_table(spark, tables_dir, "crawl_fetches").dropDuplicates(["fetch_id"])


def ns_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ns_prefixes").select("prefix", "namespace")
