"""Convert per-partition running totals into global running totals."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tabwright.sources.scratch import create_local_dataframe


def with_partition_offsets(
    df: DataFrame, partition_col: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Offset each column in ``aggs`` by the sum of its aggregate over all preceding partitions.

    Each partition is the output of one task, so only one row per task is collected and broadcast.
    """
    totals = sorted(
        df.groupBy(partition_col)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .collect()
    )
    offsets = [accumulate([row[name] for row in totals], initial=0) for name in aggs]
    schema = ", ".join(
        [f"{partition_col} int", *(f"earlier_{name} bigint" for name in aggs)]
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, zip((row[partition_col] for row in totals), *offsets), schema
    )
    global_totals = {name: col(name) + col(f"earlier_{name}") for name in aggs}
    return (
        df.join(broadcast(offsets_df), partition_col)
        .withColumns(global_totals)
        .select(*df.columns)
    )
