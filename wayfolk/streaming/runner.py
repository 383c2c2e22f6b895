"""Run streaming queries that write to output tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wayfolk.sources.outputs import Outputs
from wayfolk.sources.scratch import passing_scratch
from wayfolk.sources.tables import SnapshotTable


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. By default, batches are limited by bytes instead.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the job runs until
            stopped. By default, it exits after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    sink: SnapshotTable,
    outputs: Outputs,
    pace: Pace,
) -> DataFrame:
    """Call ``write_batch`` with each micro-batch and its 1-based number, then return the contents of ``sink``.

    Spark replays an interrupted batch with the same rows and number, and the tables skip batches that
    are already committed. The checkpoint is stored alongside the tables so they are retained or deleted
    together. If no input file has ever arrived, an empty batch 0 initializes the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id + 1)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=outputs.path("offsets"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.exists():
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), 0)
    return sink.read()
