"""Joining facts to code lists.

The lists are a few rows long, so Spark broadcasts them by its own size
threshold; should one grow past it, the same join shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def channel_type_ids(contact_types: DataFrame, channel: str) -> DataFrame:
    """contact_type_id whose label is exactly ``channel`` (several ids may share it).

    Used as the right side of a semi-join, so a repeated id could not
    multiply rows and needs no de-duplication.
    """
    return contact_types.where(F.col("channel") == F.lit(channel)).select("contact_type_id")


def with_labels(contacts: DataFrame, results: DataFrame, contact_types: DataFrame) -> DataFrame:
    """Attach ``channel`` and ``result`` labels; NULL for NULL or unlisted codes.

    Both code lists hold each id once, so the left joins never
    multiply contacts.
    """
    res = results.select("result_id", "result")
    typ = contact_types.select("contact_type_id", "channel")
    return contacts.join(typ, "contact_type_id", "left").join(res, "result_id", "left")
