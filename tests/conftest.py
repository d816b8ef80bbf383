"""Shared fixtures: the Spark session and the source folders used by job tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tabwright.operators import joins
from tabwright.session import build_session
from tabwright.sources import scratch
from tabwright.sources.catalog import (
    CUSTOMERS,
    MEASUREMENTS,
    PARCELS,
    SALES,
    SCHEMAS,
    SPECIES,
)
from tests.support import write_source

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# Synthetic strings that a naive CSV round trip or comparison would mishandle.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    r"\N",
    'a "b", c\\',
    "line\r\nbreak",
    "é",
    "e\u0301",
    "x" * 6000,
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(data_folder: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest dataset with extra nulls, edge-case strings and skewed keys covering a third of the rows."""
    tables = {
        name: pq.read_table(data_folder / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    rng = random.Random(7)
    for name, key_columns in (
        (PARCELS, ("parcelid", "id")),
        (SALES, ("id",)),
        (MEASUREMENTS, ()),
    ):
        for row in tables[name]:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in key_columns and rng.random() < 0.01
                }
            )
    for parcel, text in zip(tables[PARCELS], EDGE_CASE_STRINGS * 5):
        parcel["propertyzoningdesc"] = text
    for parcel in tables[PARCELS][::3]:
        parcel["regionidzip"] = 1
    hot_parcel = next(
        p
        for p in tables[PARCELS]
        if p["latitude"] and p["longitude"] and p["regionidzip"]
    )
    for sale in tables[SALES][::3]:
        sale["parcelid"] = hot_parcel["parcelid"]
    tables[CUSTOMERS] += [
        {"customer_id": 0, "gender": "", "age": 40, "annual_income": 60}
    ] * 100
    tables[MEASUREMENTS] += [{}, {}]
    tables[SPECIES][0]["species_name"] = None
    return write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty_source"))


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Treat every table as too large to collect to the driver or broadcast."""
    monkeypatch.setattr(scratch, "MAX_LOCAL_ROWS", 0)
    monkeypatch.setattr(scratch, "COSTLY_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "CODE_LIST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default thresholds and with the large-table code paths forced."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def separate_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small test data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
