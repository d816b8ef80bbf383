"""Incrementally maintain each parcel's latest sale and sale count, handling late and duplicate batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabwright.functions.scalars import any_of
from tabwright.plans.registry import storing_job
from tabwright.plans.sales.tables import get_latest_sale_per_parcel
from tabwright.sources.catalog import SALES, Catalog
from tabwright.sources.keyed_table import KeyedTable, find_compaction_start
from tabwright.sources.output import JobOutput

# Maximum number of ranges used to cover a batch's ids. Only recorded sales within these ranges are read.
NUM_ID_RANGES = 32


class SalesLedger:
    """Appends each sale to a log exactly once, and upserts new sales into a table with one row per parcel.

    Merges are idempotent and order-independent: reordered, replayed or overlapping batches produce the same
    table. An interrupted merge leaves the previous table readable, and the next merge applies the pending update.

    Sales are written sorted by id, so deduplication skips all Parquet pages outside the batch's id ranges.
    Like the parcel table, the log is compacted as it grows.
    """

    def __init__(self, output: JobOutput) -> None:
        self._recorded = output.table("recorded_sales")
        self._parcels = KeyedTable(
            output.table("parcel_sales"),
            lambda df: get_latest_sale_per_parcel(df, ["n_sales"]),
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of sales, inserting new parcels and updating existing ones."""
        self._catch_up()
        last_batch_id = self._recorded.last_batch()
        if (compaction_start := find_compaction_start(self._recorded)) is not None:
            self._recorded.replace(
                self._recorded.read(compaction_start).orderBy("id"),
                first_part=compaction_start,
                batch=last_batch_id,
            )
        self._recorded.append(
            self._unrecorded(batch).orderBy("id"), batch=last_batch_id + 1
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the latest sale and sale count for each parcel."""
        return self._parcels.read().select(
            "parcelid", "id", "logerror", "transactiondate", "n_sales"
        )

    def _catch_up(self) -> None:
        """Upsert the last part of the sales log into the parcel table, unless it has already been applied."""
        if (batch_id := self._recorded.last_batch()) > self._parcels.last_batch():
            self._parcels.upsert(
                self._recorded.read(first_part=-1).withColumn(
                    "n_sales", lit(1).cast("long")
                ),
                batch_id,
            )

    def _unrecorded(self, batch: DataFrame) -> DataFrame:
        sales = batch.filter("parcelid IS NOT NULL")
        if self._recorded.exists():
            candidate_ids = (
                self._recorded.read().select("id").filter(_build_id_range_filter(sales))
            )
            # An anti join alone would shuffle all candidate ids. The semi join, where Spark broadcasts the
            # batch if it is small, first narrows them down to the redelivered ids.
            sales = sales.join(
                candidate_ids.join(sales.select("id"), "id", "semi"), "id", "anti"
            )
        return sales.dropDuplicates(["id"])


def _build_id_range_filter(sales: DataFrame) -> Column:
    """Build a range predicate that covers every id in the batch and can be pushed down to Parquet statistics."""
    min_id, max_id = sales.agg(F.min("id"), F.max("id")).first()
    bucket_width = 1 if min_id is None else (max_id - min_id) // (NUM_ID_RANGES - 1) + 1
    id_ranges = (
        sales.groupBy(expr(f"id DIV {bucket_width}"))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    return any_of(
        col("id").between(lower, upper) for _, lower, upper in sorted(id_ranges)
    )


@storing_job
def merge_sales_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the sales in ``source`` into the latest-sales table in ``output``, and return the updated table."""
    ledger = SalesLedger(JobOutput(spark, output))
    ledger.merge(Catalog(spark, source).read(SALES))
    return ledger.read()
