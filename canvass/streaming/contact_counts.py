"""Live per-state, per-channel voter outreach totals while contact rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import on_or_after
from canvass.operators.lookup import with_labels
from canvass.sources import OutreachTables, stream_table
from canvass.sources.storage import job_folder, read_latest, write_version
from canvass.streaming.common import prefer_rocksdb_state

TOTALS_SCHEMA = "state string, channel string, contacts bigint, people bigint, reached_people bigint"


def outreach_keys(contacts: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Each in-window contact as up to three keyed facts: the contact, its person, and
    the person again if reached. Counting distinct facts per (state, channel) gives the
    totals, so one de-duplication serves all three distinct counts."""
    reached = F.col("result") == F.lit(cfg.reached_result)
    facts = F.array(
        F.struct(F.lit("contact").alias("kind"), F.col("contact_id").cast("string").alias("key")),
        F.struct(F.lit("person").alias("kind"), F.col("person_id").cast("string").alias("key")),
        F.struct(F.lit("reached").alias("kind"), F.when(reached, F.col("person_id").cast("string")).alias("key")),
    )
    return (
        contacts.where(on_or_after("contacted_at", cfg.cutoff))
        .select("state", "channel", F.explode(facts).alias("f"))
        .select("state", "channel", "f.kind", "f.key")
        .where(F.col("key").isNotNull())
    )


def totals_of(keys: DataFrame) -> DataFrame:
    return keys.groupBy("state", "channel").agg(
        F.count_if(F.col("kind") == "contact").alias("contacts"),
        F.count_if(F.col("kind") == "person").alias("people"),
        F.count_if(F.col("kind") == "reached").alias("reached_people"),
    )


def batch_contact_counts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same totals over the table read at once."""
    t = OutreachTables(spark, data_dir)
    labelled = with_labels(t.contact_log, t.contact_result_codes, t.contact_type_codes)
    return totals_of(outreach_keys(labelled, cfg).distinct())


def streaming_contact_counts(
    spark: SparkSession,
    data_dir: str,
    cfg: OutreachConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the live totals over every contact file that has arrived; return the stored totals.

    The stream de-duplicates (state, channel, fact) keys in its state store
    without a watermark, so a row is counted however late it arrives and a
    repeated row never twice. Totals are rewritten as a new table version on
    every micro-batch; the checkpoint keeps offsets and state, so a restart
    neither loses nor double-counts rows.
    """
    prefer_rocksdb_state(spark)
    folder = job_folder(spark, "streaming_contact_counts", data_dir)
    t = OutreachTables(spark, data_dir)
    stream = stream_table(spark, data_dir, "contact_log", max_files_per_trigger)
    labelled = with_labels(stream, t.contact_result_codes, t.contact_type_codes)
    totals = totals_of(outreach_keys(labelled, cfg).dropDuplicates(["state", "channel", "kind", "key"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, as merging the partitions would run the aggregation of all of them in one task.
        write_version(batch.repartition(1), f"{folder}/totals")

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, f"{folder}/totals", TOTALS_SCHEMA)


# Result SQL (DuckDB dialect, input tables registered as views under their names).
STREAMING_CONTACT_COUNTS_SQL = """
select c.state, t.channel, count(distinct c.contact_id) as contacts, count(distinct c.person_id) as people,
  count(distinct c.person_id) filter (where r.result = 'Canvassed') as reached_people
from contact_log c
left join contact_type_codes t on t.contact_type_id = c.contact_type_id
left join contact_result_codes r on r.result_id = c.result_id
where cast(c.contacted_at as date) >= date '2020-09-11'
group by all
"""
