"""The orders store: an append-only Parquet table with ``id`` as its identity.

Parquet tables cannot update rows in place, so the store only ever receives
new orders; statuses are derived on read from the stored completion messages
(``comanda.operators.lifecycle``).  A DataFrame read from the store keeps the
file listing it was planned with, so every figure computed from one scan sees
one consistent snapshot even while writers append.

Only one writer should append to a store at a time; each append first drops
ids the store already holds, so a retried or replayed batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from comanda.operators.keys import drop_known_keys
from comanda.operators.messages import first_in_log_order
from comanda.schema import LOG_ORDER, STORE_COLUMNS, STORE_DDL, STORE_SCHEMA, VERSION_SCHEMA
from comanda.sources.outputs import BatchTable
from comanda.sources.tables import table_exists


class OrderStore:
    """Orders at ``location``, optionally registered as catalog table ``table``.

    With ``base``, the store holds the orders of that table too; they are read
    in place and never written.
    """

    options = ""

    def __init__(self, location: str, table: str | None = None, base: str | None = None):
        self.location = location.rstrip("/")
        self.table = table
        self.base = base

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self.location)

    def create(self, spark: SparkSession) -> DataFrame:
        """Create the store empty when absent; an existing one is left untouched.

        With a table name, its namespace and an external table over the
        location are registered too.
        """
        if not self.exists(spark):
            spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(self.location)
        if self.table:
            if "." in self.table:
                spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.table.rsplit('.', 1)[0]}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({STORE_DDL}) "
                      f"USING parquet {self.options} LOCATION '{self.location}'")
            registered = self.registered_location(spark)
            if registered.rstrip("/") != self.location and not registered.endswith(self.location):
                raise ValueError(f"table {self.table} is registered at {registered}, "
                                 f"not at {self.location}")
        return self.scan(spark)

    def reset(self, spark: SparkSession, location: str) -> DataFrame:
        """Start over with an empty store at ``location``, a folder not used yet.

        The catalog table is dropped and created anew, whatever its columns
        were.  The files of the old store stay where they are.
        """
        if table_exists(spark, location):
            raise ValueError(f"{location} holds a table already")
        if self.table:
            spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        self.location, self.base = location.rstrip("/"), None
        return self.create(spark)

    def registered_location(self, spark: SparkSession) -> str:
        """Where the catalog says the table ``self.table`` keeps its files."""
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def scan(self, spark: SparkSession) -> DataFrame:
        paths = [self.location, self.base] if self.base else [self.location]
        return spark.read.schema(STORE_SCHEMA).parquet(*paths)

    def restore(self, orders: DataFrame) -> None:
        """Load an exported orders table into an absent or empty store."""
        orders.select(*STORE_COLUMNS).write.mode("append").parquet(self.location)

    def append(self, orders: DataFrame) -> None:
        """Append ``orders``, whose ids the caller has checked to be new, in one write."""
        orders.select(*STORE_COLUMNS).write.mode("append").parquet(self.location)

    def append_new(self, spark: SparkSession, orders: DataFrame) -> None:
        """Append the rows of ``orders`` whose id is not stored yet, in one write.

        ``orders`` must hold each id at most once.  The existing ids are read
        as one pruned column of the store.
        """
        orders = orders.select(*STORE_COLUMNS).persist()
        try:
            orders.count()  # tells Spark how small the batch is
            self.append(drop_known_keys(orders, self.scan(spark), ["id"]))
        finally:
            orders.unpersist()


class StreamedOrderStore(OrderStore):
    """An orders store that micro-batches write to as well.

    Every micro-batch owns a part of it, a folder of its own, and replaces that
    part when it is run again.  A batch may bring an earlier message for an
    order than the batches before it; its part then holds another version of
    the order, and reading takes the version that comes first in log order.
    Orders of ``base``, and those restored or appended, come before all others.
    """

    options = "OPTIONS (recursiveFileLookup 'true')"

    @property
    def parts(self) -> BatchTable:
        return BatchTable(self.location, VERSION_SCHEMA)

    def first_versions(self, spark: SparkSession, only: DataFrame | None = None,
                       condition: Column | str = "true", stored: bool = True,
                       details: list[str] | None = None) -> DataFrame:
        """Orders with their place in the log, which is null for stored ones.

        With ``only``, the orders with these ids; ``condition`` picks versions
        by their ``run`` and ``batch``, and ``stored`` tells whether the orders
        of ``base`` count.  ``details`` are the columns to read, besides the
        id and the place; left out, all are.
        """
        columns = ["id", *(STORE_COLUMNS[1:] if details is None else details)]
        own = self.parts.read(spark).where(condition).select(*columns, *LOG_ORDER)
        if only is not None:
            own = own.join(only.select("id"), "id", "left_semi")
        own = first_in_log_order(own)
        if not self.base or not stored:
            return own
        base = self.stored_orders(spark).select(*columns)
        if only is not None:
            base = base.join(only.select("id"), "id", "left_semi")
        return own.unionByName(base, allowMissingColumns=True)

    def stored_orders(self, spark: SparkSession) -> DataFrame:
        """The orders of ``base``."""
        return spark.read.schema(STORE_SCHEMA).parquet(self.base)

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.first_versions(spark).select(*STORE_COLUMNS)


# An existing store is left as it is: creating it returns the stored rows.
CREATE_ORDER_STORE_SQL = """
SELECT id, username, email, food, size, cost, "time", order_completed FROM food_orders
"""
