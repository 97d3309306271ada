"""Structured Streaming jobs over track rows as they arrive.

Each job reads a folder of parquet files as a stream, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted at any point: a restart resumes from
the last committed batch and replays an unfinished one with the same input and state.

Repeated deliveries of a row (same ``export_id, row_no``) are dropped with streaming
deduplication. Without a time bound every key seen is kept in the state store, spread
over the cluster by key hash; ``dedupe_delay`` bounds the state instead, for feeds where
copies of a row carry the same ``loaded_at`` and arrive within that delay of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepkit.functions.exprs import col, is_missing, long_table
from prepkit.sources import versioned

ROW_KEY = ("export_id", "row_no")


def read_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The parquet files of ``source_dir`` matching ``file_glob`` as a stream, in file
    arrival order; the schema is taken from the files present now."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_rows(stream: DataFrame, key: Sequence[str] = ROW_KEY,
                  dedupe_delay: str | None = None, event_time: str = "loaded_at") -> DataFrame:
    """The stream with repeated deliveries of a key dropped across all batches."""
    if dedupe_delay:
        return (stream.withWatermark(event_time, dedupe_delay)
                .dropDuplicates([*key, event_time]))
    return stream.dropDuplicates(list(key))


def _run(query_writer, trigger_once: bool) -> StreamingQuery:
    q = (query_writer.trigger(availableNow=True) if trigger_once
         else query_writer.trigger(processingTime="10 seconds")).start()
    if trigger_once:
        q.awaitTermination()
    return q


def ingest_stream(stream: DataFrame, target_dir: str, checkpoint_dir: str,
                  key: Sequence[str] = ROW_KEY, dedupe_delay: str | None = None,
                  trigger_once: bool = True) -> StreamingQuery:
    """Appends each distinct row once to a parquet table at ``target_dir``.

    The file sink commits each batch in its own log, so a replayed batch never adds
    rows twice; readers of ``target_dir`` see committed batches only.
    """
    rows = distinct_rows(stream, key, dedupe_delay)
    w = (rows.writeStream.format("parquet").option("path", target_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(w, trigger_once)


def _publish_result(result_dir: str):
    """Each batch's full result becomes version ``batch_id`` of the result table; a
    replayed batch rewrites its own version, so readers never see a half result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.publish(batch.sparkSession, result_dir, {"result": batch}, version=batch_id)
    return write


def read_result(spark: SparkSession, result_dir: str) -> DataFrame | None:
    """The newest committed result of a running-count stream."""
    return versioned.read_part(spark, result_dir, "result")


def _complete(agg: DataFrame, result_dir: str, checkpoint_dir: str,
              trigger_once: bool) -> StreamingQuery:
    w = (agg.writeStream.outputMode("complete").foreachBatch(_publish_result(result_dir))
         .option("checkpointLocation", checkpoint_dir))
    return _run(w, trigger_once)


def missing_counts_stream(stream: DataFrame, result_dir: str, checkpoint_dir: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Running ``column, n_rows, missing`` over every row seen (copies included).

    The state is one row of counters; each batch rewrites the small result table."""
    names = stream.columns
    agg = stream.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(is_missing(stream, c)).alias(f"m{i}") for i, c in enumerate(names)])
    rows = [{"column": F.lit(c), "n_rows": F.col("_rows"), "missing": F.col(f"m{i}")}
            for i, c in enumerate(names)]
    return _complete(agg.select(long_table(rows)), result_dir, checkpoint_dir, trigger_once)


def category_counts_stream(stream: DataFrame, result_dir: str, checkpoint_dir: str,
                           name: str = "track_genre", unknown: str = "Unknown",
                           key: Sequence[str] = ROW_KEY, dedupe_delay: str | None = None,
                           trigger_once: bool = True) -> StreamingQuery:
    """Running ``value, n``: distinct rows per category, null as ``unknown``."""
    rows = distinct_rows(stream, key, dedupe_delay)
    value = F.coalesce(col(name), F.lit(unknown)).alias("value")
    agg = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return _complete(agg, result_dir, checkpoint_dir, trigger_once)


def daily_counts_stream(stream: DataFrame, result_dir: str, checkpoint_dir: str,
                        late_after: str = "72 hours", key: Sequence[str] = ROW_KEY,
                        dedupe_delay: str | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Running ``day, n_rows, n_late, avg_popularity`` per UTC day of ``exported_at``.

    A row is late when ``loaded_at`` is more than ``late_after`` after ``exported_at``;
    late rows are only counted in ``n_late``. Days are one-day event-time windows, which
    start at midnight UTC whatever the session time zone.
    """
    rows = distinct_rows(stream, key, dedupe_delay)
    late = F.col("loaded_at") > F.col("exported_at") + F.expr(f"INTERVAL {late_after}")
    agg = (rows.withColumn("_late", late)
           .groupBy(F.window("exported_at", "1 day").alias("w"))
           .agg(F.count_if(~F.col("_late")).alias("n_rows"),
                F.count_if(F.col("_late")).alias("n_late"),
                F.avg(F.when(~F.col("_late"), F.col("popularity"))).alias("avg_popularity")))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000))
                                .cast("int"))
    return _complete(agg.select(day.alias("day"), "n_rows", "n_late", "avg_popularity"),
                     result_dir, checkpoint_dir, trigger_once)
