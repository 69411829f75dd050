"""Idempotent merges of rows into stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.types import quoted
from weirhouse.runtime import cached
from weirhouse.sinks.table import Table

_MIN_RANGE_BITS = 20
_LEADING_BITS = 8


def upsert(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` into the table, replacing existing rows that match on ``keys``.

    A key must always stay in the same partition. Only the partitions present in ``updates_df``
    are read and rewritten.
    """
    if not table.exists():
        table.replace_partitions(updates_df)
        return
    with cached(updates_df):
        affected_partitions = table.partitions_of(updates_df)
        unchanged_df = table.read(partitions=affected_partitions).join(
            updates_df, list(keys), "left_anti"
        )
        table.replace_partitions(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table with one row per integer ``key`` and a key-to-partition index.

    The index is a narrow table partitioned by key range. A batch reads only the ranges that cover
    its keys, and then only the table partitions that contain them. Keys are indexed before their
    rows are written, so a crash can leave extra index entries but never missing ones.
    """

    table: Table
    key: str

    @property
    def _index(self) -> Table:
        return type(self.table)(
            self.table.location / "_keys", ("key_range",), (self.key,)
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``. The caller should cache ``df``."""
        if not self.table.exists():
            return df.limit(0)
        if not self._index.partitions():
            self._note(self.table.read())
        keys_df = df.select(self.key)
        index_df = self._index.read(
            partitions=self._index.partitions_of(self._ranged(keys_df))
        )
        matching_partitions = self.table.partitions_of(
            index_df.join(keys_df, self.key, "left_semi")
        )
        return self.table.read(partitions=matching_partitions).join(
            keys_df, self.key, "left_semi"
        )

    def insert_unseen(self, df: DataFrame, existing_df: DataFrame | None = None) -> int:
        """Append the rows whose key is not yet in the table and return their count.

        ``df`` must have one row per key. A caller that has just called ``stored`` can pass the
        result as ``existing_df`` to avoid reading the table again.
        """
        with cached(df):
            if existing_df is None:
                existing_df = self.stored(df)
            new_df = df.join(existing_df.select(self.key), self.key, "left_anti")
            self._note(new_df)
            return self.table.append(new_df.select(*map(quoted, df.columns)))

    def upsert(self, updates_df: DataFrame) -> None:
        """Index the keys of ``updates_df`` and upsert its rows; see the module-level ``upsert``."""
        with cached(updates_df):
            self._note(updates_df)
            upsert(self.table, updates_df, [self.key])

    def _note(self, df: DataFrame) -> None:
        self._index.append(self._ranged(df.select(self.key, *self.table.partition_by)))

    def _ranged(self, df: DataFrame) -> DataFrame:
        """Add ``key_range``. Ranges widen as keys grow, bounding their count even for random 64-bit keys."""
        key_expr = f"bigint({quoted(self.key)})"
        shift_bits = (
            f"greatest(length(bin({key_expr})) - {_LEADING_BITS}, {_MIN_RANGE_BITS})"
        )
        range_start = f"shiftleft(shiftright({key_expr}, {shift_bits}), {shift_bits})"
        return df.withColumn("key_range", F.expr(range_start))
