"""The standard data profile of a table, computed before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabwright.operators.charts import histogram
from tabwright.operators.columns import numeric_columns, text_columns
from tabwright.operators.frequencies import value_counts
from tabwright.operators.profile import describe_table
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import materialize, stage


def write_summary(df: DataFrame, job_output: JobOutput, name: str) -> DataFrame:
    """Write ``<name>_value_counts`` and ``<name>_histograms``, and return per-column statistics."""
    staged = stage(df)
    summary = materialize(describe_table(staged))
    job_output.write(f"{name}_value_counts", value_counts(staged, text_columns(staged)))
    job_output.write(
        f"{name}_histograms",
        histogram(staged, numeric_columns(staged), summary=summary),
    )
    return summary
