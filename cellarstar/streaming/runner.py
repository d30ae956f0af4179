"""Shared pieces of the streaming jobs: sources, an update-history sink and
the current view over it.

Aggregates run in ``update`` output mode. Each micro-batch writes the
groups it changed to ``<output>/epoch=<batch id>`` (a re-run of a batch
after a failure rewrites only its own folder), and the current result is
the latest row of every group across epochs. With the checkpoint
location, a restarted query resumes from its last committed offsets and
state, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarstar.session import checkpoint_root, new_run_id, path_join
from cellarstar.sources.raw import Sources, raw_schema


def stream_table(src: Sources, name: str, path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    ``path`` is a folder receiving new files. By default it is the table's
    folder, or the table's file is selected with a name filter.
    """
    reader = src.spark.readStream.schema(raw_schema(name)).format(src.fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{src.folder}/{src.layout.format(name=name)}"
    if path is None and is_folder(src.spark, table):
        path = table
    if path is None:
        reader = reader.option("pathGlobFilter", src.layout.format(name=name))
        return reader.load(src.folder)
    return reader.load(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return found.exists(target) and found.getFileStatus(target).isDirectory()


def epoch_sink(output: str):
    """foreachBatch writer: one folder per batch id, rewritten if replayed."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path_join(output, f"epoch={epoch_id}"))
    return write


def start_update_stream(aggregated: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(epoch_sink(output))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_view(spark: SparkSession, output: str, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Latest row per key over all epochs of an update-history sink."""
    history = spark.read.option("basePath", output).parquet(output)
    latest = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in columns])).alias("_l")
    return history.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in columns])


def run_folders(spark: SparkSession, job: str, run_id: str | None = None) -> tuple[str, str]:
    """(output, checkpoint) folders for one run of a streaming job, under the
    shared checkpoint folder of the cluster."""
    base = path_join(checkpoint_root(spark), "cellarstar-streams", job, run_id or new_run_id())
    return path_join(base, "output"), path_join(base, "checkpoint")
