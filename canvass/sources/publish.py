"""Publishing a report as a catalog table, replaced in full on every refresh.

The new rows are written to a fresh version folder first; only after Spark
has committed that write is the catalog table pointed at it, a single
metadata change. Readers therefore see either the previous table or the new
one, never a half-written one, and a refresh that stops part way leaves the
previous table in place; running it again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from canvass.sources.storage import storage_root, write_version


def publish_table(df: DataFrame, name: str, order_by: list[Column], readers: tuple[str, ...] = ()) -> str:
    """Replace catalog table ``name`` by ``df``, stored in ``order_by`` order; return the data path.

    Reports are small (one row per state and segment), so the sorted rows go
    to one file, which keeps the stored order for readers of the files.
    ``readers`` are recorded on the table as its reader groups; enforcing them
    is the catalog's access-control layer's job.
    """
    spark = df.sparkSession
    folder = f"{storage_root(spark)}/published/{name}"
    path = write_version(df.orderBy(*order_by).coalesce(1), folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    if readers:
        groups = ",".join(readers)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('reader_groups' = '{groups}')")
    return path
