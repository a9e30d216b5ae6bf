"""Input tables, read with their declared schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of files). Reads are lazy: only the columns and rows a job uses reach
the scan, because Catalyst pushes projections and filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the files of one table inside ``source_dir``.

    A file stream watches a folder; files named ``<name>.parquet`` (or part
    files inside a ``<name>.parquet`` folder) are picked up as they appear.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(
        table_path(source_dir, name)
    ) if _is_folder(spark, table_path(source_dir, name)) else reader.option(
        "pathGlobFilter", f"{name}.parquet"
    ).parquet(source_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class OutreachTables:
    """Lazy accessor for the input tables of one data folder: ``tables.contact_log``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
