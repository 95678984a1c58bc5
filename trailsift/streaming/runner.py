"""File stream readers and a base class for exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trailsift.stores import files
from trailsift.stores.scratch import scratch_scope

# By default the file source ignores files over a week older than the newest one it has seen,
# which can skip files copied with their modification time preserved.
_UNLIMITED_FILE_AGE = "1000000d"


def stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create a stream reader with no file age limit, ignoring options set to None."""
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **reader_options)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    source_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read a directory or a single file as a stream.

    Pass ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` to split a large backlog into batches.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        stream_reader(spark, **options).format(source_format).schema(schema).load(path)
    )


def advance_state(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink, since state only updates on evaluation."""
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoint in one directory.

    The checkpoint tracks the batch IDs used by the tables. After a restart, Spark replays the
    unfinished batch with the same rows and ID, so ``store`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, output_dir: str):
        self._checkpoint = f"{output_dir}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of prepared rows into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute") or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        self.start(stream_df, every).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store(batch_df, batch_id)
