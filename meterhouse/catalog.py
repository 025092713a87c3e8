"""Register warehouse tables and views in the Spark catalog for SQL access."""

from pyspark.sql import SparkSession

from meterhouse import tables
from meterhouse.plans.gold import publish_views
from meterhouse.sources.warehouse import Table, Warehouse
from meterhouse.streaming.summaries import ACTIVITY_SPELLS, DEMAND_WINDOWS

ALL_TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}


def open_warehouse(spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
    """Register all tables and views under ``root``. Missing tables are created empty."""
    warehouse = Warehouse(spark, root, prefix)
    warehouse.create(*ALL_TABLES.values())
    publish_views(warehouse)
    DEMAND_WINDOWS.publish(warehouse)
    ACTIVITY_SPELLS.publish(warehouse)
    return warehouse
