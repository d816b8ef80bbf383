import numpy as np
import pandas as pd

from tabwright.operators.charts import box_stats, density_grid, histogram
from tests.support import assert_same_rows, rows_of


def test_histogram_includes_maximum_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.range(11).selectExpr(
        "id AS even", "5 AS constant", "double(NULL) AS blank"
    )
    bins = (
        histogram(df, df.columns)
        .toPandas()
        .sort_values("bin")
        .groupby("feature")
        .agg(list)
    )
    assert bins.n.to_dict() == {
        "even": [1] * 9 + [2],
        "constant": [0] * 5 + [11] + [0] * 4,
    }
    assert (bins.bin_start["constant"][0], bins.bin_end["constant"][-1]) == (4.5, 5.5)


def test_automatic_bins_match_numpy_in_each_group(spark, any_size):
    rng = np.random.default_rng(0)
    groups = {
        "normal": rng.normal(size=900),
        "tails": rng.standard_cauchy(400),
        "flat": rng.random(30),
    }
    groups["constant"] = np.full(5, 2.0)
    pdf = pd.concat(
        pd.DataFrame({"g": name, "v": values}) for name, values in groups.items()
    )
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, "auto")
        expected += [
            (name, "v", b, edges[b], edges[b + 1], int(n)) for b, n in enumerate(counts)
        ]
    assert_same_rows(
        histogram(spark.createDataFrame(pdf), ["v"], ["g"], bins=None).collect(),
        expected,
    )


def test_whiskers_include_fence_values_and_never_end_inside_the_box(spark):
    groups = {"on fence": [1, 2, 3, 4, 7], "gap": [0, 0, 0, 100], "blank": [None]}
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in values], "g string, v long"
    )
    assert rows_of(box_stats(df, "v", ["g"])) == [
        ("gap", 4, 0, 0, 25, 0, 25, 1),
        ("on fence", 5, 2, 3, 4, 1, 7, 0),
    ]


def test_density_grid_uses_one_cell_for_constant_axis(spark):
    df = spark.createDataFrame(
        [(0, 3), (0, 3), (5, 3), (10, 3), (None, 9)], "x long, y long"
    )
    assert rows_of(density_grid(df, "x", "y", cells=4)) == [
        (0, 0, 2),
        (2, 0, 1),
        (3, 0, 1),
    ]
