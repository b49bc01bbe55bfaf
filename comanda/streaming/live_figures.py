"""Live figures: those of the stored orders, kept up to date from changes alone.

A pipeline computes the figures of its orders once, when it starts with a new
checkpoint.  Every micro-batch then adds what its changed orders add and takes
off what they took back, so its work depends on the batch and not on how many
came before.  Only the number of new customers needs a look at the earlier
orders of the batch's customers.

Figures are written into two folders by turns; the row of totals is written
last and names the batch.  A batch that is run again starts from the figures
before it, so it adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.buckets import on_day
from comanda.operators.intervals import bucket_counts, orders_by_interval
from comanda.operators.metrics import daily_kpis, first_order_dates, order_totals
from comanda.operators.product_mix import orders_by_food
from comanda.sources.outputs import rewrite
from comanda.sources.tables import table_exists

FOLDERS = ("even", "odd")


def _changed(figures: DataFrame, signed: dict[int, DataFrame], of, key: str | None = None) -> DataFrame:
    """The figures, with those that ``of`` computes added for the orders under
    1 and taken off for those under -1, column by column for each ``key``."""
    every = figures
    for sign, orders in signed.items():
        more = of(orders)
        columns = [F.col(c) if c == key else (sign * F.col(c)).alias(c) for c in more.columns]
        every = every.unionByName(more.select(*columns), allowMissingColumns=True)
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in figures.schema.fields if f.name != key]
    return (every.groupBy(key) if key else every.groupBy()).agg(*sums)


class LiveFigures:
    """Figure tables at ``location``: totals, and with a ``day`` the
    dashboard's KPI row, food counts and quarter-hour counts for it."""

    def __init__(self, location: str, day: dt.date | None = None):
        self.location = location.rstrip("/")
        self.day = day
        #: What the figures need of an order besides its id.
        self.columns = [*(["email", "food", "time"] if day else []), "cost", "order_completed"]

    def initialize(self, spark: SparkSession, orders: DataFrame) -> None:
        """Compute the figures of all orders so far."""
        folder = self._other(self._newest(spark))
        if self.day:
            rewrite(daily_kpis(orders, self.day), f"{folder}/kpis")
            rewrite(orders_by_food(orders), f"{folder}/food_counts")
            rewrite(orders_by_interval(spark, orders, self.day), f"{folder}/buckets")
        rewrite(order_totals(orders).withColumn("batch", F.current_timestamp()), f"{folder}/totals")

    def _newest(self, spark: SparkSession, before: dt.datetime | None = None) -> str | None:
        """Folder of the newest complete figures, or of the newest from before a batch."""
        found = [(spark.read.parquet(f"{self.location}/{name}/totals").first().batch,
                  f"{self.location}/{name}")
                 for name in FOLDERS if table_exists(spark, f"{self.location}/{name}/totals")]
        return max(((batch, folder) for batch, folder in found if not before or batch < before),
                   default=(None, None))[1]

    def _other(self, folder: str | None) -> str:
        return f"{self.location}/{FOLDERS[folder == f'{self.location}/{FOLDERS[0]}']}"

    def renew(self, spark: SparkSession, signed: DataFrame, batch: dt.datetime,
              earlier: DataFrame) -> None:
        """Bring the figures up to date with what a micro-batch changes.

        ``signed`` has the orders it takes back and enters, each with a
        ``sign``, and ``earlier`` all orders from before the batch.
        """
        before = self._newest(spark, batch)
        folder = self._other(before)
        # Most batches only enter orders, or take back and enter a few.
        sides = {r.sign: signed.where(F.col("sign") == r.sign)
                 for r in signed.select("sign").distinct().collect()}

        def of(table: str) -> DataFrame:
            return spark.read.parquet(f"{before}/{table}")

        if self.day:
            kpis = _changed(of("kpis"), sides,
                            lambda orders: daily_kpis(orders, self.day).drop("new_customers"))
            more = self._more_new_customers(signed, earlier)
            rewrite(kpis.withColumn("new_customers", F.col("new_customers") + F.lit(more)), f"{folder}/kpis")
            rewrite(_changed(of("food_counts"), sides, orders_by_food, "food").where("num_orders > 0"),
                    f"{folder}/food_counts")
            today = on_day(F.col("time"), self.day)
            rewrite(_changed(of("buckets"), sides, lambda orders: bucket_counts(orders.where(today)),
                             "time_window"), f"{folder}/buckets")
        totals = _changed(of("totals").drop("batch"), sides, order_totals)
        rewrite(totals.withColumn("batch", F.lit(batch)), f"{folder}/totals")

    def _more_new_customers(self, signed: DataFrame, earlier: DataFrame) -> int:
        """How many more customers first ordered on the day."""
        until_day = ((F.col("time") < F.lit(self.day + dt.timedelta(days=1)).cast("timestamp_ntz"))
                     & F.col("email").isNotNull())
        signed, earlier = signed.where(until_day), earlier.where(until_day)
        # Only a customer of the batch who orders on the day can be new, or no longer new, on it.
        today = on_day(F.col("time"), self.day)
        customers = signed.select("email").distinct().join(
            earlier.where(today).select("email").unionByName(signed.where(today).select("email")),
            "email", "left_semi").persist()
        customers.count()  # tells Spark how few they are

        def per_date(orders: DataFrame, before: Column, more: Column) -> DataFrame:
            return orders.join(customers, "email", "left_semi").select(
                "email", F.col("time").cast("date").cast("timestamp_ntz").alias("time"),
                before.alias("before"), more.alias("more"))

        try:
            counts = (per_date(earlier, F.lit(1), F.lit(0))
                      .unionByName(per_date(signed, F.lit(0), F.col("sign")))
                      .groupBy("email", "time").agg(F.sum("before").alias("before"),
                                                    F.sum(F.col("before") + F.col("more")).alias("after")))
            new = [first_order_dates(counts.where(F.col(side) > 0))
                   .where(F.col("first_order_date") == F.lit(self.day)).count() for side in ("before", "after")]
        finally:
            customers.unpersist()
        return new[1] - new[0]

    # What the dashboard shows.
    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self._newest(spark)}/{table}")

    def kpi_row(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "kpis")

    def food_counts(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "food_counts")

    def buckets(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "buckets").orderBy("time_window")

    def totals(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "totals").drop("batch")

    def backlog(self, spark: SparkSession) -> DataFrame:
        return self.totals(spark).select("active_orders")
