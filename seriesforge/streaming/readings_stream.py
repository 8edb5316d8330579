"""Observation logs read as a stream and merged into the clean table.

Files arriving in a folder are read in modification order, a few per
micro-batch, with the declared readings schema.  Every micro-batch is merged
into the clean table with the same rule as a batch upsert (latest arrival,
then greatest id, then greatest value), so late corrections replace earlier
rows however late they are, and nothing is held in streaming state.  The
result of each merge is staged and published under the batch's number before
the table changes.  A micro-batch replayed after a stop applies that same copy
again, so the table, the quarantine and the touched series come out as without
the stop.  An optional profile table is refreshed for the series each
micro-batch touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seriesforge.plans.profile_jobs import create_profile, refresh_profile
from seriesforge.sources.observation_store import apply_merge, create_store, stage_merge, write_batch_quarantine
from seriesforge.sources.readings import READINGS_SCHEMA, split_valid
from seriesforge.sources.storage import build_once


def run_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    work: str,
    files_per_batch: int = 1,
    profile: bool = False,
) -> None:
    """Process every file now in ``source_dir`` and stop (resumable).

    ``work`` holds the clean table (``clean``), the quarantine, the stream
    checkpoint (with the staged merges) and, with ``profile``, the statistics table (``profile``).
    Calling it again later processes only files that arrived since.
    """
    store, quarantine = f"{work}/clean", f"{work}/quarantine"
    create_store(spark, store)
    if profile:
        create_profile(spark, f"{work}/profile")

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch)
        merged = f"{work}/checkpoint/merges/{batch_id}"  # batch numbers start anew with a new checkpoint
        staged = build_once(spark, merged, lambda folder: stage_merge(spark, store, valid, folder))
        write_batch_quarantine(bad, quarantine, batch_id)
        touched = apply_merge(spark, store, staged)
        if profile:
            refresh_profile(spark, store, f"{work}/profile", touched, f"{staged}-refresh-{uuid.uuid4().hex[:8]}")

    stream = (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
