"""Incremental maintenance: a clean contact table and stored funnel flags, brought up to date file by file.

Both jobs keep their state under the shared job folder and remember which
input files they have taken in, by path, size and time of writing. A run reads
new files only, whatever days their rows belong to, so late rows are never
missed. Tables that change as a whole, such as the target list and the texting
platform's, are compared or joined afresh on every run.

Everything a run writes carries one version number, and the list of files is
written last. A run that stops earlier leaves no trace for the next one, which
takes in the same files again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.operators import attribution, audience, funnel, messages
from canvass.operators.joins import null_safe_join
from canvass.schemas import CONTACT_LOG, SCHEMAS
from canvass.sources import OutreachTables
from canvass.sources.storage import committed_versions, job_folder, next_version_path, partition_folders
from canvass.sources.tables import table_path
from canvass.streaming.id_credits import EVENT_SCHEMA, answer_events, contact_events

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint"
PLATFORM_SCHEMA = "person_id bigint, state string, contacted_at timestamp_ntz, result string"
SUMMARY_SCHEMA = (
    "person_id bigint, state string, texted boolean, t_canvassed boolean, called boolean, c_canvassed boolean, "
    "t_id boolean, c_id boolean"
)
FLAGS_SCHEMA = "person_id bigint, state string, segment string, " + ", ".join(f"{flag} boolean" for flag in funnel.FLAGS)
FILE = ["path", "modificationTime", "length"]
PAIR = ["person_id", "state"]
# Tables that the flags depend on as a whole.
WHOLE_TABLES = ("target_voters", "sms_messages", "sms_message_fields", "sms_survey_responses", "contact_result_codes", "contact_type_codes")


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not incoming, plus one incoming row per key (NULL keys match)."""
    fresh = incoming.dropDuplicates(key)
    return null_safe_join(target, fresh.select(*key), key, "left_anti").unionByName(fresh)


class _Deliveries:
    """State of one job: which files it has taken in, and what it made of them, by version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self, part: str) -> list[str]:
        done = committed_versions(self.spark, f"{self.folder}/files")
        return [path for v, path in committed_versions(self.spark, f"{self.folder}/{part}").items() if v in done]

    def latest(self, part: str, schema: str) -> DataFrame:
        paths = self._versions(part)
        return self.spark.read.schema(schema).parquet(paths[-1]) if paths else self.spark.createDataFrame([], schema)

    def days(self, part: str) -> dict[str, str]:
        """Where the current rows of each day are, for a part written by day: its folder in the newest version that has one."""
        return {day: path for version in self._versions(part) for day, path in partition_folders(self.spark, version, "day").items()}

    def all(self, part: str, schema: str) -> DataFrame:
        paths = self._versions(part)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def files(self, data_dir: str, *tables: str) -> DataFrame:
        """The tables' files; their contents are not read."""
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        return reduce(DataFrame.unionByName, [files.load(table_path(data_dir, t)).select(*FILE) for t in tables])

    def new_files(self, data_dir: str, *tables: str) -> DataFrame:
        """Files of the tables that are new or were written again."""
        return self.files(data_dir, *tables).join(self.all("files", FILES_SCHEMA), FILE, "left_anti")

    def commit(self, files: DataFrame, by_day: list[str] = (), **parts: DataFrame | Callable[[], DataFrame]) -> None:
        """Write the parts in turn, the list of files last. A part may be a function that reads those before it.

        Parts named in ``by_day`` get a folder for each value of their column ``day``.
        """
        name = next_version_path(self.spark, f"{self.folder}/files").rsplit("/", 1)[1]
        self.writing = name
        for part, df in (parts | {"files": files}).items():
            writer = (df() if callable(df) else df).write.mode("errorifexists")
            (writer.partitionBy("day") if part in by_day else writer).parquet(f"{self.folder}/{part}/{name}")

    def written(self, part: str, schema: str) -> DataFrame:
        """A part that the commit under way has already written."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}/{self.writing}")


def _rows_of(spark: SparkSession, data_dir: str, table: str, paths: list[str]) -> DataFrame:
    own = [p for p in paths if f"/{table}.parquet" in p]
    return spark.read.schema(SCHEMAS[table]).parquet(*own) if own else spark.createDataFrame([], SCHEMAS[table])


def contact_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files of the contact log that have arrived since the last run into the clean contact table.

    Each contact_id keeps one row; an incoming copy replaces the stored one.
    All copies of a contact are identical, so merging files together, twice or
    in any order gives the same table. The table is stored by day of contact,
    and a run reads and writes only the days that its new files have contacts
    of; the other days stay where an earlier run wrote them.
    """
    store = _Deliveries(spark, job_folder(spark, "contact_log_merge", data_dir))
    files = spark.createDataFrame(store.new_files(data_dir, "contact_log").collect(), FILES_SCHEMA)
    paths = [r["path"] for r in files.collect()]
    if paths:
        day = F.coalesce(F.to_date("contacted_at").cast("string"), F.lit("unknown"))
        incoming, stored = _rows_of(spark, data_dir, "contact_log", paths), store.days("table")
        touched = [stored[r["day"]] for r in incoming.select(day.alias("day")).distinct().collect() if r["day"] in stored]
        merged = upsert_by_key(_contacts_in(spark, touched), incoming, ["contact_id"]).withColumn("day", day)
        # One file or a few for each day: small days share a task, and a very busy day is split.
        store.commit(files, by_day=["table"], table=merged.hint("rebalance", "day"))
    return _contacts_in(spark, list(store.days("table").values()))


def _contacts_in(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(CONTACT_LOG).parquet(*folders) if folders else spark.createDataFrame([], CONTACT_LOG)


def _pair_summary(events: DataFrame, platform: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Flags and credits of the pairs in logged events and platform texts."""
    own = {k: events.where(F.col("kind") == k) for k in ("text", "call", "response", "answer")}
    contact, answer = F.col("at").alias("contacted_at"), F.col("at").alias("responded_at")
    texts = own["text"].select(*PAIR, contact, "result").unionByName(platform.select(*PAIR, "contacted_at", "result"))
    return attribution.voter_pair_summary(
        texts, own["call"].select(*PAIR, contact, "result"), own["response"].select(*PAIR, answer), own["answer"].select(*PAIR, answer), cfg
    )


def voter_flags_upsert(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the stored funnel flags up to date, and return them for the current target list.

    What each (person, state) did is stored for everyone ever contacted. A run
    adds the events of new contact and answer files, and works out anew the
    pairs that these touch or whose platform texts have changed, from all their
    stored events. An answer that arrives long after its text thus still earns
    the credit. The flag table, keyed by (person_id, state, segment), joins this
    to the target list, so new targets find the flags of contacts made before
    they were listed. A run that finds no table changed writes nothing.
    """
    t = OutreachTables(spark, data_dir)
    store = _Deliveries(spark, job_folder(spark, "voter_flags_upsert", data_dir))
    files = spark.createDataFrame(store.new_files(data_dir, "contact_log", "survey_answers").collect(), FILES_SCHEMA)
    paths = [r["path"] for r in files.collect()]
    whole, seen = store.files(data_dir, *WHOLE_TABLES), store.latest("whole", FILES_SCHEMA)
    if not paths and whole.exceptAll(seen).isEmpty() and seen.exceptAll(whole).isEmpty():
        return store.latest("flags", FLAGS_SCHEMA)
    events = contact_events(_rows_of(spark, data_dir, "contact_log", paths), t, cfg).unionByName(
        answer_events(_rows_of(spark, data_dir, "survey_answers", paths), cfg)
    )
    known = store.all("events", EVENT_SCHEMA)
    platform = messages.platform_texts(t.sms_messages, t.sms_message_fields, t.sms_survey_responses, t.target_voters, cfg)
    platform = platform.select(*PAIR, "contacted_at", "result").distinct()
    before = store.latest("platform", PLATFORM_SCHEMA)
    changed = platform.exceptAll(before).unionByName(before.exceptAll(platform)).select(*PAIR)
    touched = events.select(*PAIR).unionByName(changed).where(F.col("person_id").isNotNull() & F.col("state").isNotNull()).distinct()
    anew = _pair_summary(
        known.unionByName(events).join(touched, PAIR, "left_semi"), platform.join(touched, PAIR, "left_semi"), cfg
    )
    columns = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    summary = store.latest("summary", SUMMARY_SCHEMA).join(touched, PAIR, "left_anti").unionByName(anew.select(*columns))
    targets = audience.eligible_voters(t.target_voters, cfg).where(F.col("person_id").isNotNull())
    store.commit(
        files, whole=whole, events=events, platform=platform, summary=summary,
        flags=lambda: funnel.voter_flags(targets, store.written("summary", SUMMARY_SCHEMA)),
    )
    return store.latest("flags", FLAGS_SCHEMA)


# Result SQL (DuckDB dialect, input tables registered as views under their
# names): the merged table holds one row per distinct contact.
CONTACT_LOG_MERGE_SQL = "select distinct * from contact_log"
