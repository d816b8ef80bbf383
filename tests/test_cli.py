import pytest

from tabwright.cli import build_parser, main
from tabwright.sources.catalog import SALES
from tabwright.sources.output import JobOutput
from tests.support import rows_of, write_table


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "output"))


def test_help_lists_jobs_streams_and_loaders():
    help_text = build_parser().format_help()
    assert all(
        name in help_text
        for name in (
            "zip_error_screen",
            "geo_clusters",
            "monitor_zip_errors",
            "load_query",
        )
    )


def test_job_accepts_options_and_rerun_overwrites_output(source, output):
    for fraction in ("0.5", "1"):
        main(
            [
                "three_way_split",
                "--source",
                source,
                "--output",
                output.folder,
                "--test-share",
                fraction,
            ]
        )
    assert output.read_report("sales_split") == {
        "train": 0,
        "validate": 0,
        "test": 1100,
    }
    assert rows_of(output.table("three_way_split").read().groupBy("split").count()) == [
        ("test", 1100)
    ]


def test_stream_processes_available_data_and_terminates(source, output, tmp_path):
    write_table(
        tmp_path / "feed" / "1.parquet",
        SALES,
        [{"id": 1, "parcelid": 20000003, "logerror": 0.5}],
    )
    main(
        [
            "monitor_zip_errors",
            "--feed",
            str(tmp_path / "feed"),
            "--source",
            source,
            "--output",
            output.folder,
        ]
    )
    assert rows_of(output.table("zip_errors").read().select("n", "mean")) == [(1, 0.5)]


def test_load_csv_writes_file_to_table(output, tmp_path):
    (tmp_path / "points.csv").write_text("Point.X,Label\n1.5,a\nNaN,b\n")
    main(
        [
            "load_csv",
            "--files",
            str(tmp_path / "points.csv"),
            "--table",
            "points",
            "--output",
            output.folder,
        ]
    )
    points_df = output.table("points").read()
    assert (points_df.columns, rows_of(points_df)) == (
        ["point_x", "label"],
        [(1.5, "a"), (None, "b")],
    )


def test_single_line_csv_is_split_across_tasks(output, tmp_path):
    (tmp_path / "long.csv").write_text("text\n" + ("x" * 999 + "\n") * 9000)
    file_args = ["--files", str(tmp_path / "long.csv"), "--single-line"]
    main(["load_csv", *file_args, "--table", "t", "--output", output.folder])
    assert (
        output.table("t").read().count(),
        len(output.table("t").read().inputFiles()) > 1,
    ) == (9000, True)


def test_list_and_nested_settings_are_exposed_as_cli_options(source, output):
    outlier_args = ["--fenced-columns", "taxamount", "yearbuilt", "--fence-factor", "3"]
    main(
        [
            "single_unit_homes",
            "--source",
            source,
            "--output",
            output.folder,
            *outlier_args,
        ]
    )
    tax_bounds, year_bounds = output.read_report("clean_homes")["fences"]
    assert (tax_bounds["feature"], year_bounds["feature"]) == ("taxamount", "yearbuilt")
    assert year_bounds["upper_bound"] == year_bounds["q3"] + 3 * (
        year_bounds["q3"] - year_bounds["q1"]
    )
