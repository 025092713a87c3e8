"""Incremental maintenance of large aggregates by appending deltas instead of rewriting them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.warehouse import Change, Table, Warehouse


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of additive deltas and a view that sums them per key.

    All columns except ``measures`` form the grouping key. The first measure is a count, and keys
    whose count nets to zero are dropped. The deltas are compacted after ``max_batches`` appends.
    """

    table: Table
    view: str
    measures: tuple[str, ...]
    max_batches: int = 50

    @property
    def keys(self) -> list[str]:
        return [name for name in self.table.schema.names if name not in self.measures]

    def publish(self, warehouse: Warehouse) -> None:
        """Publish the current aggregate as a named SQL view."""
        sum_sql = ", ".join(f"sum({name}) AS {name}" for name in self.measures)
        source = warehouse.sql_name(self.table.name)
        totals_sql = (
            f"SELECT {', '.join(self.keys)}, {sum_sql} FROM {source} GROUP BY ALL"
        )
        warehouse.create(self.table)
        warehouse.publish_view(
            self.view, f"SELECT * FROM ({totals_sql}) WHERE {self.measures[0]} != 0"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current totals. Key filters are pushed down below the aggregation."""
        return self.fold(warehouse.read(self.table))

    def add(self, change: Change, deltas: DataFrame) -> int:
        """Stage deltas, possibly several per key, and return the number of rows written."""
        if change.warehouse.batch_count(self.table) < self.max_batches:
            return change.append(self.table, self.fold(deltas))
        combined = deltas.unionByName(change.read(self.table))
        return change.replace(self.table, self.fold(combined))

    def fold(self, deltas: DataFrame) -> DataFrame:
        """Sum the deltas per key and drop keys whose count is zero."""
        sum_exprs = (F.sum(name).alias(name) for name in self.measures)
        return (
            deltas.groupBy(*self.keys)
            .agg(*sum_exprs)
            .filter(F.col(self.measures[0]) != 0)
        )
