"""The incremental run as a checkpointed file stream.

Raw event files land in a folder.  Each trigger of the stream hands the rows
of the files that arrived since the last trigger to ``run_incremental``, which
applies the stored mark, caps sessions within the batch, appends the
conformed rows and advances the mark.  The stream's checkpoint records which
files were processed, so a restart continues where it stopped; a batch
replayed after a stop between its write and the stream's commit finds its
rows at or below the advanced mark and writes nothing twice.

``trigger(availableNow=True)`` processes everything present and stops, which
makes the stream an on-demand "process what is new" job.  The file source
puts all new files in one micro-batch unless ``max_files_per_trigger`` is
given, so each trigger is one incremental batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverline.operators.cleaning import DEFAULT_CAP
from silverline.plans import runs
from silverline.schema import RAW_SCHEMA


def run_incremental_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: runs.Warehouse,
    checkpoint_dir: str,
    cap: int = DEFAULT_CAP,
    schema: StructType = RAW_SCHEMA,
    max_files_per_trigger: int | None = None,
    hook=None,
) -> list[runs.RunMetrics]:
    """Process every raw Parquet file in ``source_dir`` not yet processed, then stop.

    Returns the metrics of the incremental run of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    metrics: list[runs.RunMetrics] = []

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        metrics.append(runs.run_incremental(batch.sparkSession, batch, warehouse, cap, hook=hook))

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return metrics
