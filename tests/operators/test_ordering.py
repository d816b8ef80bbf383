from datetime import date

from pyspark.sql.functions import asc, desc_nulls_last

from tabwright.operators import ordering
from tests.support import get_physical_plan, rows_of

MAY, JUNE = date(2017, 5, 1), date(2017, 6, 1)


def test_latest_per_key_prefers_null_date_then_latest_date_then_highest_id(spark):
    rows = [
        (1, "a", JUNE, None, 1),
        (2, "a", MAY, 0.5, 1),
        (3, "b", None, 0.1, 1),
        (4, "b", JUNE, 0.2, 2),
        (5, "c", MAY, 0.9, 1),
        (6, "c", MAY, 0.3, 1),
    ]
    df = spark.createDataFrame(
        rows, "id long, key string, day date, error double, n long"
    )
    latest_df = ordering.get_latest_per_key(df, ["key"], "day", "id", summed=["n"])
    assert rows_of(latest_df) == [
        (1, "a", JUNE, None, 2),
        (3, "b", None, 0.1, 3),
        (6, "c", MAY, 0.3, 2),
    ]
    assert rows_of(
        ordering.get_latest_per_key(latest_df, ["key"], "day", "id", summed=["n"])
    ) == rows_of(latest_df)
    assert "Window" not in get_physical_plan(latest_df)


def test_row_numbers_are_consecutive_across_partitions(
    spark, any_size, separate_partitions
):
    df = spark.range(500).selectExpr(
        "id", "nullif(id * 37 % 11, 0) AS v", "if(id % 5 = 0, NULL, 'big') AS g"
    )
    order_by = [desc_nulls_last("v"), asc("id")]
    sorted_rows = sorted(df.collect(), key=lambda row: (-(row.v or 0), row.id))

    numbered_df = ordering.add_row_numbers(df, order_by, "place")
    assert rows_of(numbered_df.select("place", "id")) == list(
        enumerate((row.id for row in sorted_rows), start=1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)

    row_number_by_id = {
        row.id: row.place
        for row in ordering.add_row_numbers(df, order_by, "place", by=["g"]).collect()
    }
    for group in ("big", None):
        row_numbers = [
            row_number_by_id[row.id] for row in sorted_rows if row.g == group
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_duplicates_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 4)
    value_counts = {"a": 1, "b": 4, "c": 8, None: 9}
    df = spark.createDataFrame(
        [(value,) for value, n in value_counts.items() for _ in range(n)], "v string"
    )
    expected = [
        (value, number)
        for value, n in value_counts.items()
        for number in range(1, n + 1)
    ]
    assert rows_of(ordering.number_duplicates(df, "copy")) == expected
