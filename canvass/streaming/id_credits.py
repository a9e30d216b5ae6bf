"""Voter ID credits kept current while contacts and answers stream in.

Contacts and answers arrive as two file streams, unioned into one stream of
slim events. Each micro-batch (1) stores its events as a partition of an
evidence table keyed by batch id, (2) recomputes the credits of the voter
pairs the batch touched from all stored evidence plus the platform texts,
and (3) stores those credits as a partition of a credit log. The published
credits are the credit log folded per pair. A replayed batch rewrites the
same partitions, and every credit is an existence test over all evidence,
so an answer keyed days after its text still earns the credit and no credit
is lost or withdrawn. Platform texts come from tables read whole; each run
also works out the pairs whose platform texts are new since the last one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import on_or_after
from canvass.operators import attribution, messages
from canvass.operators.joins import null_safe_join
from canvass.operators.lookup import channel_type_ids
from canvass.sources import OutreachTables, stream_table
from canvass.sources.storage import committed_versions, job_folder, path_exists, read_latest, stage, write_version
from canvass.streaming.common import partitions_for, prefer_rocksdb_state

PAIR = ["person_id", "state"]
EVIDENCE_SCHEMA = "kind string, person_id bigint, state string, at timestamp_ntz, result string, batch bigint"
EVENT_SCHEMA = "kind string, person_id bigint, state string, at timestamp_ntz, result string"
PLATFORM_SCHEMA = "person_id bigint, result string, contacted_at timestamp_ntz, state string"
CREDITS_SCHEMA = "person_id bigint, state string, t_id boolean, c_id boolean, batch bigint"


def contact_events(contacts: DataFrame, t: OutreachTables, cfg: OutreachConfig, keep: list[str] = ()) -> DataFrame:
    res = t.contact_result_codes.select("result_id", "result")
    texts = channel_type_ids(t.contact_type_codes, cfg.text_channel).withColumn("kind", F.lit("text"))
    calls = channel_type_ids(t.contact_type_codes, cfg.call_channel).withColumn("kind", F.lit("call"))
    kinds = texts.unionByName(calls)
    return (
        contacts.where(on_or_after("contacted_at", cfg.cutoff))
        .join(kinds, "contact_type_id")
        .join(res, "result_id", "left")
        .select("kind", *PAIR, F.col("contacted_at").alias("at"), "result", *keep)
    )


def answer_events(answers: DataFrame, cfg: OutreachConfig, keep: list[str] = ()) -> DataFrame:
    since = answers.where(on_or_after("responded_at", cfg.cutoff))
    qualifying = attribution.qualifying_responses(since, cfg).select(
        F.lit("response").alias("kind"), *PAIR, F.col("responded_at").alias("at"), F.lit(None).cast("string").alias("result"),
        *keep,
    )
    answered = since.select(
        F.lit("answer").alias("kind"), *PAIR, F.col("responded_at").alias("at"), F.lit(None).cast("string").alias("result"),
        *keep,
    )
    return qualifying.unionByName(answered)


def credits_from_evidence(evidence: DataFrame, platform_rows: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Credits of the pairs in ``evidence`` (kind, person_id, state, at, result) plus platform texts."""
    events = attribution.evidence_events(evidence, cfg).unionByName(attribution.text_and_call_events(platform_rows, F.lit(True), cfg))
    return attribution.credited(attribution.summarised_events(events, cfg))


def streaming_id_credits(
    spark: SparkSession,
    data_dir: str,
    cfg: OutreachConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every contact and answer file that has arrived; return the current credits."""
    prefer_rocksdb_state(spark)
    folder = job_folder(spark, "streaming_id_credits", data_dir)
    t = OutreachTables(spark, data_dir)

    # Platform texts come from tables read whole; stored once per run so each batch reads them cheaply.
    platform_rows = stage(
        messages.platform_texts(t.sms_messages, t.sms_message_fields, t.sms_survey_responses, t.target_voters, cfg), "platform_texts"
    )

    contacts = contact_events(stream_table(spark, data_dir, "contact_log", max_files_per_trigger), t, cfg)
    answers = answer_events(stream_table(spark, data_dir, "survey_answers", max_files_per_trigger), cfg)
    events = contacts.unionByName(answers)
    evidence_dir, credit_dir = f"{folder}/evidence", f"{folder}/credits"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(evidence_dir)
        stored = session.read.schema(EVIDENCE_SCHEMA).parquet(evidence_dir)
        is_new = F.col("batch") == batch_id
        touched = stored.where(is_new).select(*PAIR).distinct()
        # All new evidence counts, so only what earlier batches stored has to be looked up.
        evidence = stored.where(is_new).unionByName(stored.where(~is_new).join(touched, PAIR, "left_semi").select(*stored.columns))
        plat = platform_rows.join(touched, PAIR, "left_semi")
        credits = credits_from_evidence(evidence, plat, cfg)
        with partitions_for(session, stored.count() + platform_rows.count()):
            credits.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(credit_dir)

    query = (
        events.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Platform texts that are new since the last run may earn credits for contacts and answers of earlier batches.
    arrived = platform_rows.exceptAll(read_latest(spark, f"{folder}/platform", PLATFORM_SCHEMA))
    if not arrived.isEmpty():
        touched = arrived.select(*PAIR).distinct()
        stored = spark.read.schema(EVIDENCE_SCHEMA).parquet(evidence_dir) if path_exists(spark, evidence_dir) else spark.createDataFrame([], EVIDENCE_SCHEMA)
        earned = credits_from_evidence(null_safe_join(stored, touched, PAIR, "left_semi"), null_safe_join(platform_rows, touched, PAIR, "left_semi"), cfg)
        with partitions_for(spark, stored.count() + platform_rows.count()):
            write_version(earned, f"{folder}/platform_credits")
        # Written last: a run that stops before looks at the same texts again.
        write_version(platform_rows, f"{folder}/platform")

    found = [credit_dir] if path_exists(spark, credit_dir) else []
    found += committed_versions(spark, f"{folder}/platform_credits").values()
    logged = [spark.read.schema(CREDITS_SCHEMA).parquet(path).select(*PAIR, "t_id", "c_id") for path in found]
    credits = reduce(DataFrame.unionByName, logged, spark.createDataFrame([], "person_id bigint, state string, t_id boolean, c_id boolean"))
    return credits.groupBy(*PAIR).agg(F.bool_or("t_id").alias("t_id"), F.bool_or("c_id").alias("c_id"))
