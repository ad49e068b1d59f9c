"""Point-in-time feature lookups backed by precomputed running totals.

A lookup reads only the buckets of the requested customers instead of scanning the order history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import days, timestamp
from ebbtide.operators.activity import hot_accounts, estimate_partition_count
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.features import (
    DEFAULT_FEATURES,
    FeatureSpec,
    as_lookups,
    features_from_lookups,
)
from ebbtide.operators.joins import fits_broadcast
from ebbtide.operators.ordering import repartition_by_keys, preceding_max, sort_groups
from ebbtide.operators.totals import (
    LIFETIME_TOTALS,
    read_running_totals,
    totals_from_probes,
)
from ebbtide.sources.incremental import AppendedTable
from ebbtide.storage import materialize, scratch_folder

# Approximate sort memory for one order and its probe, or for one row of stored totals.
_ROW_BYTES = 250


class FeatureStore:
    """Stores customer profiles and lifetime totals as of each order in shared storage.

    Totals are keyed by customer. Hot accounts are also keyed by day, and each day starts with a
    midnight snapshot of the totals, so a lookup reads one day instead of the full history.
    """

    def __init__(
        self,
        history: OrderHistory,
        customers: DataFrame,
        bucket_bytes: int = AppendedTable.bucket_bytes,
    ):
        orders = history.orders
        hot_ids = hot_accounts(history.orders, history.hot_accounts)
        self._is_hot = F.col("customer_id").isin(list(hot_ids))
        self._last_day = (timestamp(history.latest) + days(1)).cast("date")

        after_order = (F.col("order_date") + F.expr("INTERVAL 1 MICROSECOND")).alias(
            "moment"
        )
        dates = F.explode(
            F.sequence(timestamp(history.earliest).cast("date"), self._last_day)
        )
        midnight_probes = (
            orders.sparkSession.range(1)
            .select(
                F.explode(F.lit(list(hot_ids)).cast("array<long>")).alias("customer_id")
            )
            .select("customer_id", dates.alias("day"))
            .select("customer_id", F.col("day").cast("timestamp_ntz"))
        )
        n_partitions = estimate_partition_count(
            orders.sparkSession, orders.count() * _ROW_BYTES
        )
        probes = orders.select("customer_id", after_order).union(midnight_probes)
        probes = repartition_by_keys(probes, n_partitions, *probes.columns).distinct()
        totals = read_running_totals(
            orders, probes.withColumn("probe", F.lit(0)), hot_ids, n_partitions
        )

        def write_table(df: DataFrame, key: str) -> AppendedTable:
            spark = df.sparkSession
            ddl = ", ".join(map(" ".join, df.dtypes))
            folder = scratch_folder(spark, "feature-store")
            table = AppendedTable(
                spark, folder, ddl, lookup_key=[key], bucket_bytes=bucket_bytes
            )
            table.add(df)
            return table

        totals_struct = F.struct(*LIFETIME_TOTALS).alias("totals")
        self.totals = write_table(
            totals.select(self._file(), "moment", totals_struct), "file"
        )
        self.profiles = write_table(customers, "customer_id")

    def request_features(
        self, requests: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
    ) -> DataFrame:
        """Return features for each distinct request with history, as of its ``reference_date``."""
        lookups = as_lookups(requests)
        totals = totals_from_probes(
            self._read_totals, lookups, spec.windows, spec.trend_months
        )
        return features_from_lookups(
            totals, lookups, self.profiles.candidates(lookups), spec
        )

    def _file(self) -> Column:
        day = F.when(
            self._is_hot, F.least(F.col("moment").cast("date"), self._last_day)
        )
        return F.concat_ws("/", "customer_id", day).alias("file")

    def _read_totals(self, probes: DataFrame) -> DataFrame:
        """As-of join each probe to the latest totals (highest ``frequency``) for its ``file`` key.

        A key set too large to broadcast can match much of the store, so partition by row count.
        """
        probes = materialize(probes.withColumn("file", self._file()))
        lookup_keys = materialize(probes.select("file").distinct())
        candidates = self.totals.candidates(probes)
        if fits_broadcast(lookup_keys):
            lookup_keys = F.broadcast(lookup_keys)
            n_partitions = None
        else:
            n_rows = candidates.count() + probes.count()
            n_partitions = estimate_partition_count(
                probes.sparkSession, n_rows * _ROW_BYTES
            )
        # Spark would push a semi join below the shuffle that sets the partition count.
        candidates = repartition_by_keys(candidates, n_partitions, "file").join(
            lookup_keys, "file"
        )
        timeline = sort_groups(
            probes.unionByName(candidates, allowMissingColumns=True),
            "file",
            ["moment", F.col("probe").asc_nulls_first()],
            tasks=n_partitions,
        )
        probe_totals = timeline.scan(latest=preceding_max(F.col("totals"))).rows.filter(
            F.isnotnull("probe")
        )
        sum_columns = [
            name for name in LIFETIME_TOTALS if name not in ("max_amount", "last_order")
        ]
        return probe_totals.select(*probes.drop("file").columns, "latest.*").fillna(
            0, sum_columns
        )
