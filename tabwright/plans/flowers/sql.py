"""DuckDB reference queries for the flower jobs."""

from __future__ import annotations

from tabwright.plans.sql_fragments import repeat_template, scaled

_MEASUREMENT_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

LABELLED_MEASUREMENTS_SQL = f"""
SELECT species_id, species_name, {", ".join(_MEASUREMENT_COLUMNS)} FROM measurements JOIN species USING (species_id)"""

MIN_MAX_SCALE_TABLE_SQL = f"""
SELECT species_id, {repeat_template(scaled("{0}", "measurements", "{0}") + " AS {0}", _MEASUREMENT_COLUMNS)} FROM measurements"""
