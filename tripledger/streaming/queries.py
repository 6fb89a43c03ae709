"""Start streaming queries and write their results idempotently, so that batches can be replayed safely."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripledger.session import changed_settings
from tripledger.sources import files, scratch
from tripledger.sources.tables import KeyedTable

# A query copies its session's config on startup, so start queries one at a time to isolate config overrides.
_query_start_lock = Lock()

_POLL_INTERVAL_SECONDS = 2


def start_query(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or uses ``every`` as its trigger interval if set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with _query_start_lock, changed_settings(stream.sparkSession, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


def start_periodic_query(
    spark: SparkSession, action: Callable[[], None], every: str
) -> StreamingQuery:
    """Run ``action`` now and at each ``every`` interval, as a query that can be monitored and stopped.

    The action must manage its own state.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_query(
        rate_stream,
        lambda _batch_df, _batch_id: action(),
        scratch.new_scratch_path(spark),
        every,
    )


def keep_updated(
    table: KeyedTable,
    stream: DataFrame,
    every: str | None,
    output_mode: str = "update",
    store: Callable[[DataFrame, int], None] | None = None,
    state_partitions: int | None = None,
    is_current: Callable[[], bool] = lambda: True,
) -> DataFrame:
    """Write a stream to a keyed table until it terminates or ``is_current`` is false, then return the table's rows.

    ``store`` writes each micro-batch as one table version. By default, the batch's rows are upserted.
    The checkpoint is stored in the table's directory, so passing the same table again resumes the query.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # This batch was written before a restart, but must still be executed for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            (store or table.update)(batch_df, batch_id)

    checkpoint_dir = files.join(table.location, "_checkpoint")
    query = start_query(
        stream, handle_batch, checkpoint_dir, every, output_mode, state_partitions
    )
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        if every and not is_current():
            query.stop()
    return table.read()
