"""Base class for streaming jobs with a file source and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavelpoint.session import defaults, is_local
from gavelpoint.sources import files
from gavelpoint.sources.batches import DEFAULT_BATCHES, stage_batches
from gavelpoint.sources.output import OutputFolder
from gavelpoint.sources.schemas import SCHEMAS
from gavelpoint.sources.tables import verify_schema

# Defaults that a query captures at startup. Explicit session settings take precedence.
STREAM_SETTINGS = {
    # Merge a high-volume customer's requests into sessions within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# During a backfill, results finalized by one batch can be emitted with the next.
BACKFILL_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class StreamJob(ABC):
    """A streaming query over Parquet files that commits its micro-batches to an output directory.

    Each batch ID is committed atomically with its output. When Spark replays a batch after a
    restart, the job skips it if it is already committed, which gives exactly-once output.
    """

    # The source table, its required columns and the timestamp column that defines arrival order.
    table: str
    columns: tuple[str, ...]
    arrival: str
    # Whether the job buffers rows while more may arrive, and so needs a flush when the input ends.
    holds_back = False

    def __init__(self, tables: OutputFolder, checkpoint: str | None = None):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.name = type(self).__name__
        self._workspace = f"{tables.workspace}/{self.name}"
        self._verified: set[files.Version] = set()
        self.checkpoint = files.qualify_path(
            self.spark, str(checkpoint or f"{self._workspace}/state")
        )
        if self.saved.get("checkpoint", self.checkpoint) != self.checkpoint:
            raise ValueError(
                f"{tables.folder} belongs to checkpoint {self.saved['checkpoint']}"
            )

    @property
    def saved(self) -> Mapping[str, object]:
        """This job's last committed progress."""
        return self.tables.progress.get(self.name, {})

    def start(
        self, source: str, max_files: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query on ``source``, reading at most ``max_files`` files per trigger if given.

        File schemas are validated at startup and again before each micro-batch is published.
        """
        self._verify(source)
        schema = StructType([SCHEMAS[self.table][column] for column in self.columns])
        reader = self.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.transform(reader.parquet(str(source)))
            .writeStream.outputMode("append" if self.holds_back else "update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(partial(self._publish_once, source))
        )
        settings = dict(STREAM_SETTINGS)
        if is_local(self.spark):
            # Every partition commits state on every batch, and small ones are never coalesced.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        with defaults(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: str, max_files: int | None = None) -> None:
        """Process all files currently available at ``source``, then stop."""
        self.start(source, max_files, availableNow=True).awaitTermination()

    def run(
        self,
        source: str | None,
        end_of_input: bool = False,
        batches: int = DEFAULT_BATCHES,
        max_files: int | None = None,
    ) -> None:
        """Process ``source``, ``max_files`` per trigger, and flush buffered rows at end of input.

        Without a source, the stored table is the entire input, backfilled in ``batches`` batches.
        """
        if source:
            self.catch_up(source, max_files)
        else:
            self._backfill(batches)
        if not self.saved:
            raise ValueError(f"no file has arrived at {source} yet")
        if (
            self.holds_back
            and (end_of_input or not source)
            and not self.saved.get("finished")
        ):
            self.finish({**self.saved, "finished": True})

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally using its state store."""
        return rows

    @abstractmethod
    def publish(self, batch: DataFrame, progress: Mapping[str, object]) -> None:
        """Commit the output of one micro-batch together with this job's ``progress``."""

    def finish(self, progress: Mapping[str, object]) -> None:
        """Flush buffered rows and commit the output together with this job's ``progress``."""
        raise NotImplementedError

    def _backfill(self, batches: int) -> None:
        landing_dir = f"{self._workspace}/inbox"
        df = self.tables.inputs[self.table]
        with defaults(self.spark, BACKFILL_SETTINGS):
            if files.list_names(self.spark, landing_dir):
                self.catch_up(f"{landing_dir}/*")
            for _ in stage_batches(
                df.select(*self.columns), self.arrival, batches, landing_dir
            ):
                self.catch_up(f"{landing_dir}/*")

    def _verify(self, source: str) -> None:
        if not str(source).startswith(self._workspace):
            self._verified = verify_schema(
                self.spark, self.table, str(source), self.columns, self._verified
            )

    def _publish_once(self, source: str, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.saved.get("batch", -1):
            # Spark must still evaluate a replayed batch to commit its state store.
            batch.write.format("noop").mode("append").save()
        elif self.saved.get("finished"):
            raise RuntimeError(
                f"rows arrived for {self.tables.folder} after the end of its input"
            )
        else:
            self._verify(source)
            self.publish(
                batch, {**self.saved, "checkpoint": self.checkpoint, "batch": batch_id}
            )
