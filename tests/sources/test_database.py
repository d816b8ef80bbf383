"""JDBC tests against the embedded Derby database bundled with Spark, which runs in the driver JVM."""

from datetime import date

import pytest

from tabwright.cli import main
from tabwright.sources.catalog import BUILDING_CODES, CUSTOMERS, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.snapshot import BUILDING_LOOKUP_NAMES
from tests.support import rows_of

ADDRESS = "jdbc:derby:memory:sales"
ROWS = [
    *((i, i / 7, date(2017, 1, 1 + i)) for i in range(20)),
    (2**62, None, None),
    (None, 0.1 + 0.2, date(2017, 12, 31)),
]


@pytest.fixture(scope="module", autouse=True)
def sales_table(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    sales_df = spark.createDataFrame(ROWS, "id long, error double, sold date")
    sales_df.coalesce(1).write.jdbc(f"{ADDRESS};create=true", "app.sales")


def test_load_query_writes_result_to_table(spark, tmp_path):
    query_args = [
        "--url",
        ADDRESS,
        "--query",
        "SELECT * FROM sales",
        "--partition-column",
        "id",
    ]
    main(["load_query", *query_args, "--table", "sales", "--output", str(tmp_path)])
    assert rows_of(JobOutput(spark, str(tmp_path)).table("sales").read()) == ROWS


def test_load_tables_writes_snapshot_matching_catalog_schemas(spark, tmp_path):
    statements = [
        "CREATE TABLE customers (note INT, customer_id INT, gender VARCHAR(9), age SMALLINT, "
        "annual_income DOUBLE, spending_score INT)",
        "INSERT INTO customers VALUES (0, 1, 'Male', 19, 15, NULL), (0, 50, '', NULL, 16, 81)",
    ]
    for name in BUILDING_LOOKUP_NAMES:
        statements.append(
            f"CREATE TABLE {name}type ({name}typeid INT, {name}desc VARCHAR(30))"
        )
        statements.append(f"INSERT INTO {name}type VALUES (1, 'first {name}')")
    connection = spark._jvm.java.sql.DriverManager.getConnection(ADDRESS)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()

    main(
        [
            "load_tables",
            "--url",
            ADDRESS,
            "--tables",
            CUSTOMERS,
            BUILDING_CODES,
            "--output",
            str(tmp_path),
        ]
    )
    catalog = Catalog(spark, str(tmp_path))
    assert rows_of(catalog.read(CUSTOMERS)) == [
        (1, "Male", 19, 15, None),
        (50, "", None, 16, 81),
    ]
    assert rows_of(catalog.read(BUILDING_CODES)) == [
        (name, 1, f"first {name}") for name in BUILDING_LOOKUP_NAMES
    ]
