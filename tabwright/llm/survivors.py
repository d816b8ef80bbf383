"""Apply deduplication decisions to the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tabwright.llm.columns import document_id, text_hash
from tabwright.operators.joins import LookupTable
from tabwright.sources.scratch import stage


def keep_one_per_group(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows with no decision and exactly one kept row per duplicate group, preserving all columns.

    ``decisions`` has ``doc_id``, ``text_hash``, ``group`` and ``kept`` for the rows that have duplicates. A group has
    multiple kept rows only if they share an id. The decisions grow with the corpus, so they are never collected or
    broadcast.
    """
    decisions = stage(decisions.select("doc_id", "text_hash", "group", "kept"))
    lookup = decisions.groupBy("doc_id", "text_hash").agg(
        F.min("group").alias("group"), F.max("kept").alias("kept")
    )
    keyed = documents.select(struct("*").alias("row"), document_id(), text_hash())
    joined = LookupTable(lookup, ["doc_id", "text_hash"], decisions, by_hash=True).join(
        keyed, "left", match_nulls=True
    )
    representatives = joined.filter("kept").dropDuplicates(["group"])
    return joined.filter("kept IS NULL").union(representatives).select("row.*")
