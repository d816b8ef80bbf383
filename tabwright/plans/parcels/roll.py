"""Column groups, lookup tables and loaders for the parcel table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.functions.scalars import all_not_null
from tabwright.operators.joins import lookup_join
from tabwright.sources.catalog import BUILDING_CODES, PARCELS, SCHEMAS, Catalog

LOCATION_COLUMNS = ("longitude", "latitude")

# Columns used to identify typical homes, listed in the order their outliers are removed.
ROOM_COUNT_COLUMNS = ("bedroomcnt", "bathroomcnt")
HOME_SIZE_COLUMNS = ("calculatedfinishedsquarefeet", *ROOM_COUNT_COLUMNS)

# Counts, years and geographic codes. Nulls are imputed with the mode.
DISCRETE_COLUMNS = (
    "calculatedbathnbr",
    "fullbathcnt",
    "regionidcity",
    "regionidzip",
    "yearbuilt",
    "censustractandblock",
)

# Areas and monetary amounts. Nulls are imputed with the mean or median.
CONTINUOUS_COLUMNS = (
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "lotsizesquarefeet",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
)

# A numeric column whose name contains one of these is a geographic identifier, not a quantity.
CODE_COLUMN_SUBSTRINGS = ("regionid", "census")

# Lookup table names. Each table maps a parcel's <name>typeid to the label <name>desc.
LOOKUP_NAMES = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)


def code_list(catalog: Catalog, name: str) -> DataFrame:
    """Load a lookup as ``<name>typeid`` and ``<name>desc``, from its dedicated table or the shared code table."""
    if f"{name}type" in SCHEMAS:
        return catalog.read(f"{name}type")
    codes = catalog.read(BUILDING_CODES).filter(col("code_list") == name)
    return codes.selectExpr(f"typeid AS {name}typeid", f"typedesc AS {name}desc")


def join_lookup_labels(
    catalog: Catalog, df: DataFrame, lookup_names: Sequence[str] = LOOKUP_NAMES
) -> DataFrame:
    """Left join each lookup table to add its label column. Null or unmatched codes get a null label."""
    for name in lookup_names:
        df = lookup_join(df, code_list(catalog, name), [f"{name}typeid"], "left")
    return df


def load_geocoded_parcels(
    catalog: Catalog, land_uses: Sequence[str] | None = None
) -> DataFrame:
    """Load parcels with both coordinates, optionally filtered to the labels in ``land_uses``.

    The parcel ``id`` column is dropped to avoid a name collision with the sales ``id`` column.
    """
    parcels = catalog.read(PARCELS).filter(all_not_null(LOCATION_COLUMNS)).drop("id")
    if land_uses is None:
        return parcels
    codes = code_list(catalog, "propertylanduse").filter(
        col("propertylandusedesc").isin(*land_uses)
    )
    return lookup_join(parcels, codes, ["propertylandusetypeid"], "semi")


def load_parcel_zip_codes(catalog: Catalog) -> DataFrame:
    """Return ``parcelid`` and ``regionidzip`` for geocoded parcels that have a zip code."""
    return (
        load_geocoded_parcels(catalog)
        .select("parcelid", "regionidzip")
        .filter("regionidzip IS NOT NULL")
    )
