"""Job tests on small datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from tabwright.plans.homes import cleaning
from tabwright.plans.parcels import locations, profile
from tests.support import assert_same_rows, rows_of, write_source

# Area, bedrooms, bathrooms, units and zoning of parcels 1 to 9. The IQR outlier bounds are applied in sequence:
# 700 to 2,300 for area, 0.875 to 5.875 for bedrooms and 0 to 4 for bathrooms, dropping parcels 9, 8 and 7 in turn.
HOMES = [
    (1100, 2, 1, 1, "A"),
    (1200, 2, 1, 1, "A"),
    (1300, 3, 2, 2, "B"),
    (1400, 3, 2, 4, None),
    (1500, 4, 2, None, None),
    (1600, 4, 3, None, None),
    (1700, 3, 9, 1, "C"),
    (1800, 12, 2, 1, "C"),
    (9000, 3, 2, 1, "C"),
]
UNUSED_CODE_COLUMNS = ("heatingorsystemtypeid", "buildingqualitytypeid")


@pytest.fixture(scope="module")
def village(tmp_path_factory):
    """Write a source with ``HOMES``, a shop and a home with null latitude. Parcel 1 has two sales, the rest one."""
    columns = (
        "calculatedfinishedsquarefeet",
        "bedroomcnt",
        "bathroomcnt",
        "unitcnt",
        "propertyzoningdesc",
    )
    overrides = [
        *(dict(zip(columns, home)) for home in HOMES),
        {"propertylandusetypeid": 2},
        {"latitude": None},
    ]
    overrides[0]["poolcnt"] = 1
    for parcel in overrides[:5]:
        parcel["yearbuilt"] = 1990
    defaults = {"id": 0, "longitude": 1, "latitude": 1, "propertylandusetypeid": 1}
    sale = {"logerror": 0.1, "transactiondate": date(2017, 1, 1)}
    land_uses = enumerate([cleaning.SINGLE_FAMILY, "Shop"], start=1)
    return write_source(
        tmp_path_factory.mktemp("village"),
        properties_2017=[
            {**defaults, **parcel, "parcelid": n}
            for n, parcel in enumerate(overrides, start=1)
        ],
        predictions_2017=[{**sale, "id": n, "parcelid": max(1, n)} for n in range(12)],
        propertylandusetype=[
            {"propertylandusetypeid": code, "propertylandusedesc": label}
            for code, label in land_uses
        ],
    )


def write_parcels_source(folder, *parcel_values):
    columns = ("longitude", "latitude", "fips", "regionidcity")
    rows = [
        {"parcelid": n, "id": n, **dict(zip(columns, values))}
        for n, values in enumerate(parcel_values)
    ]
    return write_source(folder, properties_2017=rows)


def test_row_and_column_counts_after_each_cleaning_step(spark, village):
    # The dense columns are the four sale columns, both coordinates, the land use code and label, the year built,
    # and the five columns in HOMES. Units and zoning are dropped in the last step.
    counts = [
        row[2:] for row in rows_of(cleaning.cleaning_stage_counts(spark, village))
    ]
    assert counts == [
        (11, 48),
        (10, 48),
        (9, 48),
        (8, 48),
        (7, 48),
        (6, 48),
        (6, 14),
        (6, 14),
        (6, 12),
    ]


def test_missing_value_report_after_outlier_removal(spark, village):
    null_stats = {
        feature: tuple(rest)
        for feature, *rest in cleaning.home_column_gaps(spark, village).collect()
    }
    assert {
        feature: stats
        for feature, stats in null_stats.items()
        if stats != (6, 1, "drop_sparse")
    } == {
        "poolcnt": (5, 5 / 6, "drop_sparse"),
        "propertyzoningdesc": (3, 1 / 2, "drop_unfillable"),
        "unitcnt": (2, 1 / 3, "drop_unfillable"),
        "yearbuilt": (1, 1 / 6, "most_frequent"),
    }
    assert len(null_stats) == 48 - 11


def test_summary_statistics_for_dropped_columns(spark, village):
    summary_df = cleaning.unfillable_column_summary(spark, village)
    expected = [
        ("unitcnt", 4, 3, "1.0", 2, 2.0, math.sqrt(2), 1.0, 1.0, 1.5, 2.5, 4.0),
        ("propertyzoningdesc", 3, 2, "A", 2, *[None] * 7),
        *(
            (name, 0, 0, *[None] * 9)
            for name in (*UNUSED_CODE_COLUMNS, "heatingorsystemdesc")
        ),
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_unit_count_statistics_before_and_after_recoding(spark, village, tmp_path):
    summary_df = cleaning.dropped_column_numeric_review(spark, village, str(tmp_path))
    expected = [
        ("unitcnt", 4, 2.0, math.sqrt(2), 1.0, 1.0, 1.5, 2.5, 4.0),
        ("unitcnt_recoded", 4, 1.75, 1.5, 1.0, 1.0, 1.0, 1.75, 4.0),
        *((name, 0, *[None] * 7) for name in UNUSED_CODE_COLUMNS),
    ]
    assert_same_rows(summary_df.collect(), expected)
    assert rows_of(spark.read.parquet(str(tmp_path / "unit_counts"))) == [
        (1, 2),
        (2, 1),
        (4, 1),
    ]


def test_inertia_of_county_and_city_centroids(spark, tmp_path):
    # The county centroid is at longitude 4, and the city centroids are at longitudes 1 and 10.
    source = write_parcels_source(
        tmp_path,
        (0, 5, 1, 1),
        (2, 5, 1, 1),
        (10, 5, 1, 2),
        (7, 6, None, None),
        (3, None, 1, 1),
    )
    expected = [
        ("fips", 1, 4, 16 + 4 + 36 + 10),
        ("regionidcity", 2, 4, 1 + 1 + 0 + 10),
    ]
    assert rows_of(locations.centroid_inertia(spark, source)) == expected


def test_kmeans_restarts_when_points_change_within_same_bounding_box(spark, tmp_path):
    for inner_points, first_cluster in (
        ([], (1, 0, 0)),
        ([(1, 2), (2, 1)], (3, 1, 1)),
        ([(1, 2), (2, 4)], (3, 1, 2)),
    ):
        source = write_parcels_source(
            tmp_path / "source", (0, 0), (10, 10), *inner_points
        )
        trace_df = locations.kmeans_resumed(
            spark, source, str(tmp_path / "output"), iterations=1
        )
        assert rows_of(trace_df)[0] == (1, 0, *first_cluster)


@pytest.mark.parametrize("constant", [3.0, 2.0**52, 1e300])
def test_histogram_puts_constant_column_in_middle_bin(spark, tmp_path, constant):
    bins_df = profile.histogram_numeric(
        spark, write_parcels_source(tmp_path, (constant,), (constant,))
    )
    assert rows_of(
        bins_df.filter("feature = 'longitude' AND n > 0").select("bin", "n")
    ) == [(5, 2)]
