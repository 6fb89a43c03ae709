"""Consume each incoming file once by moving it into a batch directory.

A batch writes a manifest before moving its files and keeps the ``open-`` prefix until it completes. An interrupted
run therefore resumes with the same files, and new arrivals, even with a reused name, wait for the next batch.
Files are renamed to sequence numbers because Spark cannot read every name; ``_files.json`` records the originals.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import SparkSession

from tripledger.sources import files
from tripledger.sources.incoming import TRIP_FILE_SUFFIX, TripFile, list_trip_files

_OPEN_PREFIX = "open-"
_DONE = "done"
_MANIFEST_FILE = "_files.json"


def consume_files(
    spark: SparkSession,
    incoming_dir: str,
    consumed_dir: str,
    batch_handler: Callable[[Sequence[TripFile], str], None],
    max_files_per_batch: int | None = None,
) -> None:
    """Call ``batch_handler`` with each batch's files and name: incomplete batches first, then pending files.

    A backlog is split into batches in file name order, which also determines precedence between versions of a job.
    Both directories must be on the same file system. Nothing is deleted: completed batches are archived in ``done``.
    """

    def process_batch(batch_name: str) -> None:
        batch_dir = files.join(consumed_dir, _OPEN_PREFIX + batch_name)
        batch_handler(_claim_files(spark, incoming_dir, batch_dir), batch_name)
        files.move(spark, batch_dir, files.join(consumed_dir, _DONE, batch_name))

    for dir_name in files.matches(spark, consumed_dir, f"{_OPEN_PREFIX}*"):
        process_batch(dir_name.removeprefix(_OPEN_PREFIX))

    pending_files = list_trip_files(spark, incoming_dir)
    for batch_files in batched(
        pending_files, max_files_per_batch or max(len(pending_files), 1)
    ):
        batch_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        with files.publishing(
            spark, consumed_dir, _OPEN_PREFIX + batch_name
        ) as staging_dir:
            files.write_text_file(
                spark,
                files.join(staging_dir, _MANIFEST_FILE),
                json.dumps([file[:2] for file in batch_files]),
            )
        process_batch(batch_name)


def _claim_files(
    spark: SparkSession, incoming_dir: str, batch_dir: str
) -> list[TripFile]:
    """Move the manifest's remaining files into the batch directory, skipping any that the sender has removed."""
    existing_names = set(files.matches(spark, batch_dir, f"*{TRIP_FILE_SUFFIX}"))
    claimed_files = []
    for index, (name, landed_ms) in enumerate(
        json.loads(files.read_text_file(spark, files.join(batch_dir, _MANIFEST_FILE)))
    ):
        source = files.join(incoming_dir, name)
        stored_name = f"{index:06d}{TRIP_FILE_SUFFIX}"
        if stored_name not in existing_names:
            if not files.exists(spark, source):
                continue
            files.move(spark, source, files.join(batch_dir, stored_name))
        claimed_files.append(
            TripFile(name, landed_ms, files.join(batch_dir, stored_name))
        )
    return claimed_files
