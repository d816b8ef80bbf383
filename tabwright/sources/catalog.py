"""The source tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.files import join_path

PARCELS = "properties_2017"
SALES = "predictions_2017"
BUILDING_CODES = "building_codes"
CUSTOMERS = "mall_customers"
MEASUREMENTS = "measurements"
SPECIES = "species"
POINT_LINES = "point_lines"

SCHEMAS = {
    PARCELS: """
        parcelid bigint, id bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid bigint,
        calculatedbathnbr double, finishedfloor1squarefeet double, calculatedfinishedsquarefeet double,
        finishedsquarefeet12 double, fips bigint, fireplacecnt double, fullbathcnt double,
        garagecarcnt double, garagetotalsqft double, hashottuborspa double, heatingorsystemtypeid bigint,
        latitude double, longitude double, lotsizesquarefeet double, poolcnt double,
        propertylandusetypeid bigint, propertyzoningdesc string, rawcensustractandblock double,
        regionidcity bigint, regionidzip bigint, storytypeid bigint, threequarterbathnbr double,
        typeconstructiontypeid bigint, unitcnt double, yearbuilt bigint, structuretaxvaluedollarcnt double,
        taxvaluedollarcnt double, landtaxvaluedollarcnt double, taxamount double, taxdelinquencyflag string,
        censustractandblock bigint""",
    SALES: "id bigint, parcelid bigint, logerror double, transactiondate date",
    "airconditioningtype": "airconditioningtypeid bigint, airconditioningdesc string",
    "heatingorsystemtype": "heatingorsystemtypeid bigint, heatingorsystemdesc string",
    "propertylandusetype": "propertylandusetypeid bigint, propertylandusedesc string",
    BUILDING_CODES: "code_list string, typeid bigint, typedesc string",
    CUSTOMERS: "customer_id bigint, gender string, age bigint, annual_income bigint, spending_score bigint",
    MEASUREMENTS: """
        species_id bigint, sepal_length double, sepal_width double, petal_length double,
        petal_width double""",
    SPECIES: "species_id bigint, species_name string",
    POINT_LINES: "line_id bigint, raw_line string",
}


@dataclass(frozen=True)
class Catalog:
    """A directory that holds each source table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    address: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def query(self, sql: str) -> DataFrame:
        """Run Spark SQL with table names in braces, as in ``SELECT * FROM {species}``."""
        return self.spark.sql(
            sql,
            **{table: self.read(table) for table in SCHEMAS if f"{{{table}}}" in sql},
        )

    def check_columns(self, table: str) -> None:
        """Raise if the files are missing a declared column, which Spark would silently read as nulls."""
        actual_columns = self.spark.read.parquet(self.path(table)).columns
        missing = [
            name for name in self.read(table).columns if name not in actual_columns
        ]
        if missing:
            raise ValueError(f"Table {table} lacks the columns {missing}")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return join_path(self.address, f"{table}.parquet")
