"""Texts sent to people who had already opted out, found while messages stream in.

Messages arrive in any order, so an opt-out may come after the texts that it
forbids, and an earlier opt-out after a later one. Each micro-batch stores its
opt-outs and its outbound texts by contact, and then looks both ways: new texts
are held against all opt-outs so far, and contacts whose first opt-out has
moved are held against all their stored texts. Only the buckets of those
contacts are read again.

What a batch finds is appended to the table of breaches. A contact's first
opt-out only ever moves back, so the earliest one recorded for a text is the
right one, and rows written before are never changed. A batch that runs again
after a stop writes the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.operators import messages
from canvass.sources import OutreachTables, stream_table
from canvass.sources.storage import job_folder, path_exists

BUCKETS = 32
TEXTS = "platform_contact_id string, message_id bigint, sent_at timestamp_ntz, import_source string, batch bigint, bucket int"
OPT_OUTS = "platform_contact_id string, opted_out_at timestamp_ntz, batch bigint"
BREACHES = "platform_contact_id string, message_id bigint, opted_out_at timestamp_ntz, sent_at timestamp_ntz, import_source string, batch bigint"


def breaches(texts: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Texts sent later than their contact's opt-out; ``opt_outs`` has one row for each contact."""
    late = texts.join(opt_outs, "platform_contact_id").where(F.col("sent_at") > F.col("opted_out_at"))
    return late.select("platform_contact_id", "message_id", "opted_out_at", "sent_at", "import_source")


def _first(opt_outs: DataFrame) -> DataFrame:
    return opt_outs.groupBy("platform_contact_id").agg(F.min("opted_out_at").alias("opted_out_at"))


class _Store:
    """The job's tables, one partition for each micro-batch."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def write(self, df: DataFrame, name: str, batch_id: int, *partitions: str) -> None:
        rows = df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("batch", *partitions).parquet(f"{self.folder}/{name}")


def take_in(batch: DataFrame, batch_id: int, contacts: DataFrame, store: _Store, cfg: OutreachConfig) -> None:
    """Store one micro-batch of messages and the breaches that it brings to light."""
    spark = batch.sparkSession
    own = batch.where((F.col("direction") == "outbound") | messages.is_opt_out(cfg)).join(contacts, "message_id")
    store.write(own.where(messages.is_opt_out(cfg)).select("platform_contact_id", F.col("sent_at").alias("opted_out_at")), "opt_outs", batch_id)
    texts = own.where(F.col("direction") == "outbound").select("platform_contact_id", "message_id", "sent_at", "import_source")
    texts = texts.distinct().withColumn("bucket", F.pmod(F.xxhash64("platform_contact_id"), F.lit(BUCKETS)).cast("int"))
    store.write(texts.repartition("bucket"), "texts", batch_id, "bucket")

    # From here on only stored rows of this and earlier batches are read, so a repeated batch finds the same.
    opt_outs = store.read(spark, "opt_outs", OPT_OUTS).where(F.col("batch") <= batch_id)
    stored = store.read(spark, "texts", TEXTS)
    before = _first(opt_outs.where(F.col("batch") < batch_id)).withColumnRenamed("opted_out_at", "before")
    moved = _first(opt_outs.where(F.col("batch") == batch_id)).join(before, "platform_contact_id", "left")
    moved = moved.where(F.col("before").isNull() | (F.col("opted_out_at") < F.col("before"))).select("platform_contact_id", "opted_out_at")
    buckets = [r[0] for r in moved.select(F.pmod(F.xxhash64("platform_contact_id"), F.lit(BUCKETS)).cast("int")).distinct().collect()]
    earlier = stored.where((F.col("batch") < batch_id) & F.col("bucket").isin(buckets))
    found = breaches(stored.where(F.col("batch") == batch_id), _first(opt_outs)).unionByName(breaches(earlier, moved))
    store.write(found, "breaches", batch_id)


def streaming_opt_out_breaches(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every message file that has arrived; return all texts sent after an opt-out, once each."""
    store = _Store(job_folder(spark, "streaming_opt_out_breaches", data_dir))
    contacts = messages.field_values(OutreachTables(spark, data_dir).sms_message_fields, cfg.contact_field, "platform_contact_id")
    query = (
        stream_table(spark, data_dir, "sms_messages", max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, contacts, store, cfg))
        .option("checkpointLocation", f"{store.folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    text = ["platform_contact_id", "message_id", "sent_at", "import_source"]
    first = store.read(spark, "breaches", BREACHES).groupBy(*text).agg(F.min("opted_out_at").alias("opted_out_at"))
    return first.select("platform_contact_id", "message_id", "opted_out_at", "sent_at", "import_source")


# Result SQL (DuckDB dialect, input tables registered as views under their names).
STREAMING_OPT_OUT_BREACHES_SQL = r"""
with m as (
  select distinct f.value as platform_contact_id, m.* from sms_messages m join sms_message_fields f on f.message_id = m.message_id
  where f.name = 'contact_id' and f.value is not null
), stops as (
  select platform_contact_id, min(sent_at) as opted_out_at from m
  where direction = 'inbound' and lower(regexp_replace(body, '^\s+|\s+$', '', 'g')) = 'stop' group by all
)
select platform_contact_id, message_id, opted_out_at, sent_at, import_source from m join stops using (platform_contact_id)
where direction = 'outbound' and sent_at > opted_out_at
"""
