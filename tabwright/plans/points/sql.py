"""DuckDB reference queries for the expected output of the point jobs."""

from __future__ import annotations

from tabwright.plans.sql_fragments import grid_counts_sql

POINT_FILE_INGEST_SQL = r"""
WITH cut AS (
    SELECT *, [regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1') FOR field IN split(raw_line, ',')] AS fields
    FROM point_lines),
judged AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
               FOR field IN fields] AS numbers,
           len([field FOR field IN fields IF field IN ('', 'NA', 'N/A', 'NaN', 'null')]) AS n_missing
    FROM cut)
SELECT line_id,
       CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank' WHEN raw_line = 'x,y' THEN 'header'
            WHEN len(fields) = 2 AND list_count(numbers) + n_missing = 2 THEN 'ok' ELSE 'bad' END AS status,
       if(status = 'ok', numbers[1], NULL) AS col1, if(status = 'ok', numbers[2], NULL) AS col2,
       coalesce(col2 > 3, false) AS above_three
FROM judged"""

POINT_DENSITY_GRID_SQL = grid_counts_sql(
    f"({POINT_FILE_INGEST_SQL})", "col1", "col2", "above_three"
)
