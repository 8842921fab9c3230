"""Profile submissions as a stream, with the same outcomes as the batch job.

The stream removes resent copies (state kept in the checkpoint, so also across restarts), runs
the per-request checks against the fixed tables, and appends checked requests to an
exactly-once Parquet sink. Finalisation reads the committed requests and assigns insert ids and
the latest edit per profile, so late submissions still lose to later ones and the result equals
the batch job over the same requests, however the stream was split or restarted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dossier.database import Database
from dossier.operators import ingest
from dossier.schema import STAGING

CHECKED_COLUMNS = (
    "request_id", "received_at", "info", "action", "reason", "_is_new", "_profile", "_rank", "_person",
    "_agent", "_operator", "_date_from", "_date_to",
)


def consume_requests(
    spark: SparkSession,
    db: Database,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Check every submission now in `source_dir` and append it once to `<out_dir>/checked`.

    `source_dir` may be a pattern that matches several files or folders.
    """
    reader = spark.readStream.schema(STAGING["profile_request"].schema()).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir).dropDuplicates(["request_id"])
    checked = ingest.checked_requests(db, requests).select(*CHECKED_COLUMNS)
    query = (
        checked.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/checked")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{out_dir}/checked")
    )
    query.awaitTermination()


def finalize_requests(spark: SparkSession, db: Database, out_dir: str) -> DataFrame:
    """Outcomes and the resulting unit_profile from all committed checked requests.

    Writes a fresh `<out_dir>/final-<id>/` holding outcomes, unit_profile and rejected requests,
    and returns the outcomes.
    """
    none = spark.createDataFrame([], STAGING["profile_request"].schema())
    schema = ingest.checked_requests(db, none).select(*CHECKED_COLUMNS).schema  # there may be no submission yet
    checked = spark.read.schema(schema).parquet(f"{out_dir}/checked").dropDuplicates(["request_id"])
    outcomes, profiles, rejected = ingest.outcomes_of_checked(db, checked)
    final = f"{out_dir}/final-{uuid.uuid4().hex}"
    ingest.write_tables({"unit_profile": profiles, "rejected_requests": rejected, "outcomes": outcomes}, final)
    return spark.read.parquet(f"{final}/outcomes.parquet")
