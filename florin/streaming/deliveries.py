"""Structured Streaming of landed deliveries: feed files and mailbox messages.

Each landed file holds whole deliveries. A micro-batch takes the oldest files not yet
processed, up to a total size: all cleaning keeps to one feed file or one message, so it
doesn't matter which deliveries share a batch. Every batch runs all its tasks however little
it holds, so batches are measured in bytes, not in files that may be tiny. ``maxFileAge`` is lifted so a delivery that
lands late with an old timestamp is still taken. Progress lives in the checkpoint
folder, so a restarted query resumes where it stopped.

Every micro-batch is held in memory while its outputs are written (it is read once, not
once per output), and written with ``foreachBatch`` into folders keyed by batch id,
overwriting: a batch replayed after a failure replaces its own earlier output instead of
adding to it, so the union of all batch folders is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from florin.plans import feeds, mail_feeds
from florin.tables import path_exists

_NO_AGE_LIMIT = "36500d"
_BATCH_BYTES = 256 * 1024 * 1024


def landed_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int | None) -> DataFrame:
    """Landed files, oldest first; a batch takes ``files_per_trigger`` of them, or 256 MB if that is None."""
    limit = ("maxBytesPerTrigger", _BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("maxFileAge", _NO_AGE_LIMIT)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _write_batch(outputs: dict[str, DataFrame], held: list[DataFrame], batch_id: int, out_dir: str) -> None:
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
    for df in held:
        df.unpersist()


def feed_outputs(batch: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Company and location cleaning, both violation outputs and per-file counts of one
    batch, and the tables kept in memory for them."""
    batch = batch.persist()
    companies = feeds.clean_companies(feeds.company_rows(batch)).persist()
    locations = feeds.clean_locations(feeds.location_rows(batch)).persist()
    company_violations = feeds.company_violations(companies).persist()
    location_violations = feeds.location_violations(locations).persist()
    counts = (feeds.counts_per_file(companies, company_violations, "company")
              .unionByName(feeds.counts_per_file(locations, location_violations, "location")))
    return ({"companies": companies, "locations": locations, "company_violations": company_violations,
             "location_violations": location_violations, "file_counts": counts},
            [company_violations, location_violations, companies, locations, batch])


def message_outputs(batch: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Veiling cleaning of the messages of one batch (already once per message)."""
    batch = batch.persist()
    attachments = mail_feeds.veiling_attachments(batch).persist()
    parsed = mail_feeds.parsed_veiling(batch, attachments).persist()
    batches = mail_feeds.cleaned_veiling_batches(parsed).persist()
    return ({"kept": mail_feeds.veiling_kept(batches), "removed_ids": mail_feeds.veiling_removed_ids(batches),
             "violations": mail_feeds.veiling_violations(batches),
             "quarantine": mail_feeds.veiling_rejects(batch, attachments, parsed)},
            [batches, parsed, attachments, batch])


def _run(stream: DataFrame, outputs, out_dir: str, checkpoint_dir: str, max_batches: int | None):
    """Process all that has landed; ``max_batches`` ends the query after so many batches (to simulate a stop)."""
    query = (stream.writeStream.foreachBatch(lambda df, i: _write_batch(*outputs(df), i, out_dir))
             .option("checkpointLocation", checkpoint_dir))
    if max_batches is None:
        q = query.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = query.trigger(processingTime="0 seconds").start()
        while len(q.recentProgress) < max_batches and q.isActive:
            q.awaitTermination(0.2)
        q.stop()
    return q


def run_feed_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                    checkpoint_dir: str, max_batches: int | None = None, files_per_trigger: int | None = None):
    """Process every landed feed file not yet processed; a later call resumes from the checkpoint."""
    return _run(landed_stream(spark, landing_dir, schema, files_per_trigger), feed_outputs, out_dir, checkpoint_dir, max_batches)


def run_message_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                       checkpoint_dir: str, max_batches: int | None = None, files_per_trigger: int | None = None):
    """Process landed messages; a message landing twice is processed once.

    Deduplication keeps the ids seen so far in the query's state (no watermark, so a late
    message is never dropped as late). The state grows with the number of distinct message
    ids; the session settings of this library keep it on disk, not in memory.
    """
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger).dropDuplicates(["message_id"])
    return _run(stream, message_outputs, out_dir, checkpoint_dir, max_batches)


def stream_output(spark: SparkSession, out_dir: str, name: str, outputs, schema: StructType) -> DataFrame:
    """One output of all batches so far, by what ``outputs`` gives for input of ``schema``; empty before the first batch."""
    blank = outputs(spark.createDataFrame([], schema))[0][name]
    if not path_exists(spark, f"{out_dir}/{name}"):
        return blank
    return spark.read.schema(blank.schema).parquet(f"{out_dir}/{name}").select(*blank.columns)
