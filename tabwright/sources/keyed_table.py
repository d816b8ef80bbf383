"""A stored table with one current row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright.sources.stored_table import StoredTable

# The whole table is compacted once its delta parts exceed REWRITE_AT_SHARE of the base part's size. Until then,
# only the delta parts are compacted, whenever their count reaches COMBINE_AT_PARTS.
REWRITE_AT_SHARE = 0.25
COMBINE_AT_PARTS = 64


class KeyedTable:
    """Merge-on-read upserts on plain Parquet, with a cost that scales with batch size rather than table size.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each batch is
    stored as a delta that ``read`` merges in, until enough deltas accumulate to justify
    compaction. A failure at any point leaves the previous version of the table readable.
    """

    def __init__(
        self, table: StoredTable, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._table = table
        self._merge = merge

    def last_batch(self) -> int:
        """Return the id of the last merged batch, or -1 if there is none."""
        return self._table.last_batch()

    def upsert(self, updates: DataFrame, batch: int) -> None:
        """Insert new keys and update existing ones. Idempotent: an already merged batch id is skipped."""
        if batch <= self.last_batch():
            return
        if (first_part := find_compaction_start(self._table)) is None:
            self._table.append(self._merge(updates), batch=batch)
        else:
            self._table.replace(
                self._merge(self._table.read(first_part).unionByName(updates)),
                first_part=first_part,
                batch=batch,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read(merge=self._merge)


def find_compaction_start(table: StoredTable) -> int | None:
    """Return the index of the first part to compact, or ``None`` if no compaction is needed."""
    base_size, *delta_sizes = table.part_sizes() or [0]
    if sum(delta_sizes) > REWRITE_AT_SHARE * base_size:
        return 0
    return 1 if len(delta_sizes) >= COMBINE_AT_PARTS else None
