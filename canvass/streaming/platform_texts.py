"""Platform messages turned into voter text-contact rows as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.operators import messages
from canvass.sources import OutreachTables, stream_table
from canvass.sources.storage import job_folder, path_exists
from canvass.streaming.common import prefer_rocksdb_state

ROWS_SCHEMA = "person_id bigint, result string, contacted_at timestamp_ntz, state string"


def streaming_platform_texts(
    spark: SparkSession,
    data_dir: str,
    cfg: OutreachConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append platform text rows of newly arrived messages to a table, without duplicates.

    Messages are the stream; fields, surveys and the target list are read
    whole and joined stream-static. Rows are de-duplicated in the state store
    and appended through the file sink, whose commit log makes each
    micro-batch land exactly once, so a resumed run continues after the last
    committed message.
    """
    prefer_rocksdb_state(spark)
    folder = job_folder(spark, "streaming_platform_texts", data_dir)
    t = OutreachTables(spark, data_dir)
    resolved, answered = messages.message_lookups(t.sms_message_fields, t.sms_survey_responses, t.target_voters, cfg)
    stream = stream_table(spark, data_dir, "sms_messages", max_files_per_trigger)
    rows = messages.platform_text_rows(messages.organisation_messages(stream, cfg), resolved, answered)
    query = (
        rows.dropDuplicates(messages.TEXT_COLUMNS)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/rows")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{folder}/rows/_spark_metadata"):
        return spark.createDataFrame([], ROWS_SCHEMA)
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/rows")
