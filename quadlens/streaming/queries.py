"""Structured Streaming versions of ingest and the live dump monitors.

Landed dump lines arrive as parquet files (``dump_file, line_no, value, landed_at``) in a landing
folder. Every query keeps its progress in a checkpoint folder, so it can be stopped and started
again at any point: the file source replays nothing it already committed, and the sinks are
exactly-once.

* ``start_ingest`` appends every line, classified once, to a file sink partitioned by outcome
  (``quad`` / ``error``); Spark's sink log makes each micro-batch appear exactly once.
* The aggregates keep their running counts in the state store and, after every micro-batch,
  write the complete result table as a new version (see ``quadlens.sources.storage``). A
  replayed micro-batch just writes the same table again.

No watermark is set: late lines still count in their own hour or group, as the monitors must
not drop anything. State grows with the number of groups (tags, files, host-hours), not with
the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadlens.functions.terms import iri_host
from quadlens.operators.crawl import graph_key, stored_fetches
from quadlens.operators.ingest import QUAD_COLUMNS, classify_lines, ingest_quads
from quadlens.operators.literals import language_histogram
from quadlens.sources.storage import read_latest, write_version

LANDED_SCHEMA = "dump_file string, line_no bigint, value string, landed_at timestamp"
FETCH_SCHEMA = (
    "fetch_id bigint, graph_iri string, fetched_at timestamp, http_status int, dump_file string"
)


def read_landed_lines(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed dump lines from the parquet files appearing in ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def read_landed_fetches(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the crawler's log rows from the parquet files appearing in ``landing_dir``."""
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append quads and rejected lines, parsed once, to one table partitioned by outcome."""
    classified = classify_lines(lines.drop("landed_at")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "quad").otherwise("error")
    )
    writer = (
        classified.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", out_dir)
        .outputMode("append")
    )
    return _run(writer, checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The quad table and the quarantine written by ``start_ingest``."""
    table = spark.read.parquet(out_dir)
    quads = table.where(F.col("outcome") == "quad").select("dump_file", "line_no", *QUAD_COLUMNS)
    errors = table.where(F.col("outcome") == "error").select(
        "dump_file", "line_no", "line", "reason", "n_terms"
    )
    return quads, errors


def _start_snapshots(
    result: DataFrame, out_root: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    def commit(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_root)

    writer = result.writeStream.outputMode("complete").foreachBatch(commit)
    return _run(writer, checkpoint_dir, available_now)


def live_language_histogram(lines: DataFrame) -> DataFrame:
    """Object-literal occurrences per language tag over all landed lines."""
    return language_histogram(ingest_quads(lines.drop("landed_at")))


def _utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_host_quads(lines: DataFrame) -> DataFrame:
    """Quads per graph host and landing hour (UTC); lines without a landing time are left out."""
    quads = ingest_quads(lines.where(F.col("landed_at").isNotNull()).select("value", "landed_at"))
    # Only an IRI with '://' has a host; asking for that costs less than working each host out twice.
    return (
        quads.where((F.col("graph.kind") == "iri") & F.contains("graph.value", F.lit("://")))
        .select(
            iri_host(F.col("graph.value")).alias("host"),
            _utc_hour(F.col("landed_at")).alias("window_start"),
        )
        .groupBy("host", "window_start")
        .agg(F.count("*").alias("n_quads"))
    )


def file_error_rates(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, rejected lines and their share."""
    classified = classify_lines(lines.drop("landed_at"))
    return (
        classified.groupBy("dump_file")
        .agg(F.count("*").alias("n_lines"), F.count_if(F.col("reason").isNotNull()).alias("n_errors"))
        .withColumn("error_rate", F.col("n_errors") / F.col("n_lines"))
    )


def landing_delays(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """How long each stored fetch took to land, and which ones have not landed at all.

    One row per stored fetch: ``fetch_id, graph_iri, fetched_at, n_quads, first_landed_at,
    last_landed_at, delay_s``. Both streams feed one running aggregate per document of a dump file, so
    it does not matter which row comes first or how late. A document's state is three numbers and the
    fetches logged for it in that file, in practice one; a row logged twice counts once.
    """
    fetch = F.struct("fetch_id", "fetched_at")
    document = ["dump_file", "graph_iri"]
    logged = stored_fetches(fetches).select(
        *document, fetch.alias("fetch"), F.lit(0).alias("quad"), F.lit(None).cast("timestamp").alias("landed_at")
    )
    landed = graph_key(ingest_quads(lines)).select(
        *document,
        F.lit(None).cast(logged.schema["fetch"].dataType).alias("fetch"),
        F.lit(1).alias("quad"),
        "landed_at",
    )
    return (
        logged.unionByName(landed)
        .groupBy(*document)
        .agg(
            F.collect_set("fetch").alias("fetches"),
            F.sum("quad").alias("n_quads"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select("*", F.inline("fetches"))
        .select(
            "fetch_id", "graph_iri", "fetched_at", "n_quads", "first_landed_at", "last_landed_at",
            ((F.unix_micros("first_landed_at") - F.unix_micros("fetched_at")) / 1e6).alias("delay_s"),
        )
    )


def start_monitor(
    result: DataFrame, out_root: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``out_root`` holding the current complete result of a streaming aggregate."""
    return _start_snapshots(result, out_root, checkpoint_dir, available_now)


def read_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete result written by ``start_monitor``."""
    return read_latest(spark, out_root)
