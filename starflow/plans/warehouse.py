"""The whole model over one delivery of landing data, as lazy batch DataFrames.

``BatchWarehouse`` treats every landing table as a single delivery: bronze
stamps all rows of a table with one ``ingest_at``, silver keeps the latest row
per key, and gold is built from silver's versions (one per key, since there is
one delivery) and current silver lookups.  Nothing is computed until a caller
runs an action; each table is one Catalyst plan that Spark optimises end to
end (filters and projections reach the Parquet scans).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.keyed import latest_per_key
from starflow.plans import bronze as bronze_layer
from starflow.plans import gold as gold_layer
from starflow.plans import silver as silver_layer
from starflow.sources.landing import Landing


class BatchWarehouse:
    def __init__(self, spark: SparkSession, landing_dir: str, clock: Column | None = None):
        self.spark = spark
        self.landing = Landing(spark, landing_dir)
        self.clock = clock if clock is not None else F.current_timestamp()
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _memo(self, layer: str, name: str, build) -> DataFrame:
        key = (layer, name)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def bronze(self, entity: str) -> DataFrame:
        return self._memo("bronze", entity, lambda: bronze_layer.bronze(
            self.landing[entity], entity, self.clock))

    def silver_versions(self, entity: str) -> DataFrame:
        """Silver's change log for one delivery: the latest row per key."""
        return self.silver(entity)

    def silver(self, entity: str) -> DataFrame:
        return self._memo("silver", entity, lambda: silver_layer.silver(
            self.bronze(entity), entity, self.clock))

    def gold(self, name: str) -> DataFrame:
        def build() -> DataFrame:
            g = gold_layer.spec(name)
            lookups = {e: self.silver(e) for e in g.lookups}
            return gold_layer.build(name, self.silver_versions(g.driver), lookups, self.clock)
        return self._memo("gold", name, build)

    def current(self, name: str) -> DataFrame:
        """Current rows of a gold table: the open version of each key.

        For a history table the open version is the latest one, so it is
        computed as a latest-per-key reduction of the source rows rather than
        by building every validity interval and filtering.
        """
        g = gold_layer.spec(name)
        if g.merge != "history":
            return self.gold(name)
        lookups = {e: self.silver(e) for e in g.lookups}
        rows = g.source(self.silver_versions(g.driver), lookups, self.clock)
        latest = latest_per_key(rows, g.keys, g.sequence)
        return latest.select(
            *latest.columns,
            F.col(g.sequence).alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(True).alias("is_current"))

    def register_views(self) -> list[str]:
        """Register every table as a temporary view (``bronze_orders``,
        ``silver_orders``, ``gold_fact_sales``, ...) so the model can be queried
        with SQL; returns the view names.  Views are lazy: nothing runs until a
        query reads them."""
        names = []
        for entity in silver_layer.SILVER:
            table = bronze_layer.TABLE_NAMES[entity]
            self.bronze(entity).createOrReplaceTempView(f"bronze_{table}")
            self.silver(entity).createOrReplaceTempView(f"silver_{table}")
            names += [f"bronze_{table}", f"silver_{table}"]
        for name in list(gold_layer.GOLD) + list(gold_layer.GOLD_VARIANTS):
            self.gold(name).createOrReplaceTempView(f"gold_{name}")
            names.append(f"gold_{name}")
        return names

