"""Readers and writers for CSV with a header: standard CSV for other tools, and a lossless round-trip format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.sql_text import quoted_col

# RFC 4180: quotes inside a field are doubled, whitespace is preserved, and a field may span lines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV is not splittable, so each file is read by a single task and must stay small.
    "maxRecordsPerFile": 100_000,
}
_LOSSLESS_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": r"\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    text_columns: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header. Empty fields are read as null.

    Without a schema, types are inferred from all rows, which costs an extra pass; ``text_columns``
    remain strings even if they look numeric. Spark cannot split multiline CSV files, so
    pass ``multiline=False`` for very large single files that have no multiline fields.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    if schema is None:
        inferred_schema = (
            spark.read.options(**options).csv(path, inferSchema=True).schema
        )
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in text_columns else f
                for f in inferred_schema
            ]
        )
    return spark.read.options(**options).csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, for other tools. Nulls are written as empty fields.

    Use ``stored_table.export_csv`` to overwrite a previous export.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_lossless_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    r"""Write CSV files that round-trip exactly through :func:`read_lossless_csv`.

    Null is written as ``\N`` to distinguish it from an empty string. A string that itself consists of
    backslashes followed by ``N`` is escaped with an extra backslash.
    """
    escaped = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    escaped.write.options(**_LOSSLESS_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_lossless_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files written by :func:`write_lossless_csv`."""
    escaped = spark.read.options(**_LOSSLESS_CSV_OPTIONS).csv(
        list(paths), schema=schema
    )
    return _replace_in_string_columns(escaped, r"\A\\(\\+N)\z", "$1")


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: regexp_replace(quoted_col(name), pattern, replacement)
            for name in string_columns
        }
    )
