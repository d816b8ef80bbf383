"""Streaming jobs for the parcels table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, stddev_samp, when

from tabwright.operators.columns import numeric_columns
from tabwright.operators.profile import mask_non_numeric
from tabwright.operators.reshape import feature_name, build_feature_index, melt
from tabwright.sources.catalog import PARCELS
from tabwright.sources.output import JobOutput
from tabwright.streaming.runtime import Feed, RunningJob, refresh_report

_AGGREGATE_FUNCTIONS = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}


def profile_parcels(feed: Feed, output: JobOutput) -> RunningJob:
    """Update ``parcel_profile`` with per-column null counts and summary statistics as parcels arrive."""
    parcels_df = feed.stream(PARCELS)
    columns = parcels_df.columns
    column_stats = melt(mask_non_numeric(parcels_df), columns).groupBy("feature_no")
    column_stats = column_stats.agg(
        count("*").alias("n_rows"),
        count("value").alias("n"),
        *(
            agg_func("value").alias(name)
            for name, agg_func in _AGGREGATE_FUNCTIONS.items()
        ),
    )
    is_numeric = col("feature_no").isin(
        [columns.index(name) for name in numeric_columns(parcels_df)]
    )

    def build_report(state_df: DataFrame) -> DataFrame:
        feature_index_df = build_feature_index(state_df.sparkSession, columns)
        # The state has only one row per column, so it is safe to broadcast.
        return feature_index_df.join(broadcast(state_df), "feature_no", "left").select(
            feature_name(columns),
            expr("coalesce(n_rows, 0) AS n_rows"),
            expr("coalesce(n_rows - n, 0) AS n_rows_null"),
            expr("try_divide(n_rows - n, n_rows) AS pct_rows_null"),
            *(when(is_numeric, col(name)).alias(name) for name in _AGGREGATE_FUNCTIONS),
        )

    return refresh_report(column_stats, build_report, feed, output, "parcel_profile")
