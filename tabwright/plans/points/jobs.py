"""Jobs that ingest points from a CSV export and show how feature scaling affects clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, size, split, trim, when

from tabwright.functions.csv_fields import (
    unquote_field,
    parse_finite_number,
    is_missing,
)
from tabwright.functions.scalars import all_not_null, all_of, exceeds
from tabwright.operators.charts import density_grid
from tabwright.operators.kmeans import fit_kmeans
from tabwright.operators.scaling import fit_ranges, min_max_scale
from tabwright.plans.registry import job, storing_job
from tabwright.sources.catalog import POINT_LINES, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import stage

# Maps CSV field names to output column names.
FIELD_TO_COLUMN = {"x": "col1", "y": "col2"}
COORDINATE_COLUMNS = tuple(FIELD_TO_COLUMN.values())
SCALED_COORDINATE_COLUMNS = tuple(f"{name}_scaled" for name in COORDINATE_COLUMNS)

# From visual inspection, the points form two bands separated at this value of the second field.
NUM_BANDS = 2
BAND_THRESHOLD = 3


def parse_points(lines: DataFrame) -> DataFrame:
    """Validate each ``raw_line`` and add ``status``, both coordinates and the heuristic label ``above_three``.

    The status is ``blank``, ``header``, ``ok`` (exactly two fields, each numeric or missing) or ``bad``.
    Coordinates are null unless the status is ``ok``.
    """
    line = col("raw_line")
    # Limit the split: one extra field is enough to reject a line, however many commas it has.
    fields_df = lines.withColumn(
        "fields", split(line, ",", len(COORDINATE_COLUMNS) + 1)
    )
    fields_df = fields_df.withColumns(
        {
            name: unquote_field(get("fields", index))
            for index, name in enumerate(FIELD_TO_COLUMN)
        }
    )
    parsed_df = fields_df.withColumns(
        {axis: parse_finite_number(col(name)) for name, axis in FIELD_TO_COLUMN.items()}
    )
    is_valid = all_of(
        col(axis).isNotNull() | is_missing(col(name))
        for name, axis in FIELD_TO_COLUMN.items()
    )
    status = (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(line == ",".join(FIELD_TO_COLUMN), "header")
        .when((size("fields") == len(COORDINATE_COLUMNS)) & is_valid, "ok")
        .otherwise("bad")
    )
    coordinates = [
        when(col("status") == "ok", col(axis)).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]
    points = parsed_df.withColumn("status", status).select(
        *lines.columns, "status", *coordinates
    )
    return points.withColumn("above_three", exceeds("col2", BAND_THRESHOLD))


@storing_job
def point_file_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV export into typed points and return every line with its status.

    Writes valid lines to ``points`` and quarantines malformed lines, with their raw text, in ``bad_lines``.
    """
    parsed = parse_points(Catalog(spark, source).read(POINT_LINES))
    lines = stage(
        parsed.withColumn("raw_line", expr("if(status = 'bad', raw_line, NULL)"))
    )
    job_output = JobOutput(spark, output)
    job_output.write(
        "points",
        lines.filter("status = 'ok'").select(
            "line_id", *COORDINATE_COLUMNS, "above_three"
        ),
    )
    job_output.write(
        "bad_lines", lines.filter("status = 'bad'").select("line_id", "raw_line")
    )
    return lines.drop("raw_line")


@job
def point_density_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count points per grid cell and heuristic band, as an alternative to a scatter plot."""
    return density_grid(
        _load_complete_points(spark, source), *COORDINATE_COLUMNS, by=["above_three"]
    )


@job
def scaling_comparison(
    spark: SparkSession, source: str, output: str | None = None, *, k: int = NUM_BANDS
) -> DataFrame:
    """Cluster the raw and min-max scaled points, to show how a feature with a large range masks the true groups.

    Also writes ``cluster_agreement`` (point counts by raw cluster, scaled cluster and heuristic band) and
    ``scaling_grid`` (point counts by grid cell and both cluster labels, as an alternative to two scatter plots).
    """
    points = _load_complete_points(spark, source)
    scaled = min_max_scale(points, fit_ranges(points, COORDINATE_COLUMNS))
    clustered = fit_kmeans(points, COORDINATE_COLUMNS, k).assign(scaled, "raw_cluster")
    clustered = fit_kmeans(scaled, SCALED_COORDINATE_COLUMNS, k).assign(
        clustered, "scaled_cluster"
    )
    agreement = clustered.groupBy("raw_cluster", "scaled_cluster", "above_three").agg(
        count("*").alias("n")
    )
    job_output = JobOutput(spark, output)
    job_output.write("cluster_agreement", agreement)
    job_output.write(
        "scaling_grid",
        density_grid(
            clustered, *COORDINATE_COLUMNS, by=["raw_cluster", "scaled_cluster"]
        ),
    )
    return clustered.select(
        "line_id",
        *COORDINATE_COLUMNS,
        *SCALED_COORDINATE_COLUMNS,
        "above_three",
        "raw_cluster",
        "scaled_cluster",
    )


def _load_complete_points(spark: SparkSession, source: str) -> DataFrame:
    # Filter after staging so that predicate pushdown does not make Spark parse each line a second time.
    parsed = parse_points(Catalog(spark, source).read(POINT_LINES))
    return stage(parsed.select("line_id", *COORDINATE_COLUMNS, "above_three")).filter(
        all_not_null(COORDINATE_COLUMNS)
    )
