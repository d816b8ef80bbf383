from datetime import date, datetime
from decimal import Decimal

from hypothesis import example, given
from hypothesis import strategies as st

from tabwright.sources.csv import (
    read_csv,
    read_lossless_csv,
    write_csv,
    write_lossless_csv,
)
from tabwright.sources.scratch import new_scratch_folder
from tests.support import rows_of

# Synthetic strings built from characters that need special handling in CSV.
TEXTS = st.none() | st.text('",\\N \t\r\n#\x00é\ufeff', max_size=5)


def round_trip_csv(df):
    folder = new_scratch_folder(df.sparkSession, "csv").path
    write_lossless_csv(df, folder)
    return read_lossless_csv(df.sparkSession, [folder], df.schema)


@given(st.lists(TEXTS, min_size=40, max_size=80))
@example(
    [
        None,
        "",
        " ",
        "NA",
        "null",
        r"\N",
        r"\\N",
        "\\N\n",
        '"',
        '""',
        "a\r\nb",
        "\r",
        "x" * 20_000,
    ]
)
def test_strings_round_trip_losslessly(spark, texts):
    df = spark.createDataFrame(zip(texts, reversed(texts)), "a string, b string")
    assert rows_of(round_trip_csv(df)) == rows_of(df)
    assert rows_of(round_trip_csv(df.select("a"))) == rows_of(df.select("a"))


def test_non_string_types_round_trip_losslessly(spark):
    timestamp = datetime(2017, 3, 12, 1, 30, 0, 123456)
    rows = [
        (
            2**63 - 1,
            0.1 + 0.2,
            date(1500, 1, 1),
            timestamp,
            timestamp,
            Decimal("1.10"),
            True,
        ),
        (None,) * 7,
    ]
    df = spark.createDataFrame(
        rows,
        "a long, b double, c date, d timestamp, e timestamp_ntz, f dec(4,2), g boolean",
    )
    assert rows_of(round_trip_csv(df)) == rows_of(df)


def test_schema_inference_scans_all_rows_of_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,size,code\n" + "1,2,007\n" * 300 + ",,\n")
    (tmp_path / "b.csv").write_text("n,size,code\n2,2.5,1\n")
    df = read_csv(spark, str(tmp_path), text_columns=["code"])
    assert df.dtypes == [("n", "int"), ("size", "double"), ("code", "string")]
    assert rows_of(df.distinct()) == [(1, 2, "007"), (2, 2.5, "1"), (None, None, None)]


def test_write_csv_escapes_quotes_by_doubling(spark, tmp_path):
    df = spark.createDataFrame(
        [(' say "hi", ok', None)], "text string, n int"
    ).coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert (
        next((tmp_path / "out").glob("*.csv")).read_text()
        == 'text,n\n" say ""hi"", ok",\n'
    )
    assert rows_of(read_csv(spark, str(tmp_path / "out"), df.schema)) == rows_of(df)
