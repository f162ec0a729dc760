"""Base class for streaming jobs, and a helper to backfill a job from stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from wardline.sources.parquet import write_parquet
from wardline.storage import exists, make_folder, move, new_work_folder


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder.

    A new instance on the same folder resumes from the checkpoint.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @abstractmethod
    def apply(self, df: DataFrame, batch_number: int) -> None:
        """Process a micro-batch and persist the result. Batch numbers start at 1; the last batch may be replayed."""

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger interval such as '1 minute'."""
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: self.apply(df, batch_id + 1)
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()


def backfill(job: StreamJob, *tables: DataFrame, deliveries: int = 3) -> None:
    """Replay stored tables through a job, one table per input stream, split into several deliveries.

    Rows are distributed round-robin, so each delivery spans all dates and most rows arrive late.
    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = tables[0].sparkSession
    folders = [new_work_folder(spark, "backfill") for _ in tables]
    streams = []
    for df, folder in zip(tables, folders, strict=True):
        deliveries_df = df.withColumn(
            "delivery", monotonically_increasing_id() % deliveries
        )
        write_parquet(deliveries_df, f"{folder}/waiting", partition_by=["delivery"])
        make_folder(spark, f"{folder}/inbox")
        streams.append(
            spark.readStream.schema(df.schema).parquet(
                f"{folder}/inbox", recursiveFileLookup=True
            )
        )
    for delivery in range(deliveries):
        for folder in folders:
            if exists(spark, pending_path := f"{folder}/waiting/delivery={delivery}"):
                move(spark, pending_path, f"{folder}/inbox/{delivery}")
        job.start(*streams).awaitTermination()
