"""File-based streaming sources, including replay of a stored log as a stream."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from mirepoix.scratch import materialize, scratch_path
from mirepoix.session import configure, estimate_task_count
from mirepoix.sources.deliveries import list_files
from mirepoix.sources.files import exists, total_bytes

FLIGHT_EVENT_SCHEMA = (
    "flight_id string, event_date string, event_time string, flight string, origin_iata string, origin_icao string, "
    "destination_iata string, destination_icao string, equipment string, operator string, registration string"
)

REPLAY_BATCHES = 3
_PARTITION_BYTES = 16 << 20
_LISTING_SCHEMA = "file_name string, stored_as string, path string, size bigint, modified bigint, folder string"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader with no practical age limit. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "json",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from JSON Lines or Parquet files written by other jobs. Use ``Inbox`` for external deliveries."""
    return _create_stream_reader(spark, files_per_batch).load(
        path, format=file_format, schema=schema
    )


@dataclass(frozen=True)
class Inbox:
    """A streaming source that picks up every file delivered to the landing directory ``folder``.

    Spark's file source skips empty files and files with hidden-style names, so new files are recorded in listings
    under ``notices`` and Spark streams those instead. Retain that directory for as long as the stream's checkpoint.
    """

    spark: SparkSession
    folder: str
    notices: str
    files_per_batch: int = 1000

    def scan(self) -> None:
        """Append the files that have arrived since the last scan to the listing."""
        new_files_df = list_files(self.spark, self.folder, required=False)
        if exists(self.spark, self.notices):
            new_files_df = materialize(
                new_files_df.join(
                    self.spark.read.schema(_LISTING_SCHEMA).parquet(self.notices),
                    "path",
                    "left_anti",
                )
            )
            if new_files_df.isEmpty():
                return
        new_files_df.write.option("maxRecordsPerFile", self.files_per_batch).parquet(
            self.notices, mode="append"
        )

    def files(self) -> DataFrame:
        """Return the file listing as a stream, starting with all existing files."""
        self.scan()
        return read_folder_stream(
            self.spark, self.notices, _LISTING_SCHEMA, "parquet", files_per_batch=1
        )

    def follow(self, query: StreamingQuery, seconds: int = 10) -> None:
        """Poll for new files at an interval of ``seconds`` until ``query`` terminates."""
        while not query.awaitTermination(seconds):
            self.scan()


def compute_batch_size(num_files: int, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the number of files per batch needed to process ``num_files`` within ``num_batches``."""
    return max(1, math.ceil(num_files / num_batches))


def replay(
    log_df: DataFrame, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored log as a stream of about ``num_batches`` micro-batches, as in a backfill.

    State partitions are never coalesced, so the stream gets its own session with shuffle partitions sized for the log.
    """
    spark = log_df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    columns = StructType.fromDDL(schema).names
    log_df.select(columns).repartition(
        num_batches * spark.sparkContext.defaultParallelism
    ).write.parquet(replay_dir)
    session = configure(spark.newSession())
    session.conf.set(
        "spark.sql.shuffle.partitions",
        estimate_task_count(spark, total_bytes(spark, replay_dir), _PARTITION_BYTES),
    )
    return read_folder_stream(
        session,
        replay_dir,
        schema,
        "parquet",
        compute_batch_size(list_files(spark, replay_dir).count(), num_batches),
    )
