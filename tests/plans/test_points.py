import numpy as np

from tabwright.plans.points import jobs
from tabwright.plans.points.sql import POINT_FILE_INGEST_SQL
from tabwright.sources.output import JobOutput
from tests import support
from tests.support import rows_of

# Synthetic export lines covering valid input, edge cases and deliberately malformed records.
VALID_LINES = {
    "1,3": (1, 3, False),
    ' "-1.5" ,+3.1E0': (-1.5, 3.1, True),
    ".5,2.": (0.5, 2, False),
    ",": (None, None, False),
    'NaN,"N/A"': (None, None, False),
    '"",4': (None, 4, True),
}
BLANK_LINES = [None, "", "   "]
MALFORMED_LINES = [
    *(
        "1",
        "1,2,",
        "1;2",
        "\t",
        " x,y",
        "1,2\n",
        "1,\t2",
        '" 1",2',
        '""1"",2',
        '"1,5",2',
    ),
    *(
        "inf,1",
        "1e999,1",
        "1d,1",
        "0x1p3,1",
        "−1,1",
        "١,1",
        "nan,1",
        ".,1",
        "1" * 20_000 + "x,1",
    ),
]


def test_ingest_validates_lines_and_quarantines_malformed_records(spark, tmp_path):
    expected = {
        **{line: ("ok", *point) for line, point in VALID_LINES.items()},
        "x,y": ("header", None, None, False),
        **dict.fromkeys(BLANK_LINES, ("blank", None, None, False)),
        **dict.fromkeys(MALFORMED_LINES, ("bad", None, None, False)),
    }
    lines = [
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(expected)
    ]
    source = support.write_source(tmp_path / "source", point_lines=lines)
    output = JobOutput(spark, str(tmp_path))
    result_df = jobs.point_file_ingest(spark, source, output.folder)
    assert [row[1:] for row in rows_of(result_df)] == list(expected.values())
    support.assert_matches_sql(result_df, POINT_FILE_INGEST_SQL, source)
    assert [row[1:] for row in rows_of(output.table("points").read())] == list(
        VALID_LINES.values()
    )
    assert [
        line for _, line in rows_of(output.table("bad_lines").read())
    ] == MALFORMED_LINES


def test_clusters_match_labels_only_after_scaling(spark, source, tmp_path):
    points = jobs.scaling_comparison(spark, source, str(tmp_path)).toPandas()
    assert sorted(points.line_id) == sorted(
        support.query_to_pandas(POINT_FILE_INGEST_SQL, source).dropna().line_id
    )
    raw = points[["col1", "col2"]]
    scaled = points[["col1_scaled", "col2_scaled"]]
    np.testing.assert_allclose(scaled, (raw - raw.min()) / (raw.max() - raw.min()))
    for features, clusters in (
        (raw, points.raw_cluster),
        (scaled, points.scaled_cluster),
    ):
        inertia = (
            ((features - features.groupby(clusters).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert inertia <= 1.05 * support.best_inertia(features.to_numpy(), 2)
    assert abs(points.scaled_cluster.corr(points.above_three)) > 0.9
    assert abs(points.raw_cluster.corr(points.above_three)) < 0.3
    counts = points.value_counts(
        ["raw_cluster", "scaled_cluster", "above_three"]
    ).to_dict()
    agreement_df = JobOutput(spark, str(tmp_path)).table("cluster_agreement").read()
    assert {row[:3]: row[3] for row in rows_of(agreement_df)} == counts
