"""Point-in-time customer features, computed only from orders strictly before the cutoff.

Each feature group is a set of expressions over :mod:`ebbtide.operators.totals`, so training,
backfills and per-request lookups share the same feature definitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import CHANNELS, COUNTRIES, SEGMENTS, TRAILING_WINDOWS, TREND_MONTHS
from ebbtide.functions.categories import ordinal_code
from ebbtide.functions.literals import nested_literal
from ebbtide.functions.numbers import (
    clip_lower,
    null_to_zero,
    rounded_money,
    rounded_ratio,
)
from ebbtide.functions.timestamps import (
    month_number,
    month_start,
    timestamp,
    whole_days,
)
from ebbtide.operators.blocks import (
    AddedFeature,
    FeatureBlock,
    block_features,
    require_features,
    with_block_features,
)
from ebbtide.operators.bloom import bloom_semi_join
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.joins import fits_broadcast, join_dimension
from ebbtide.operators.skew import hot_keys
from ebbtide.operators.totals import (
    RECENT_MONTHS,
    first_trend_month,
    totals_at_cutoffs,
    totals_per_lookup,
)

RFM_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "max_order_value",
)
TREND_FEATURES = (
    "order_frequency_slope",
    "spend_slope",
    "rolling_avg_orders_3m",
    "spend_change_ratio",
)
ATTRIBUTE_FEATURES = (
    "tenure_days",
    "segment_encoded",
    "channel_encoded",
    "country_encoded",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for the feature matrix. The defaults produce 22 features.

    ``added`` lists custom features and ``blocks`` computes them; see :meth:`with_blocks`.
    """

    windows: Sequence[int] = TRAILING_WINDOWS
    trend_months: int = TREND_MONTHS
    segments: Sequence[str] = SEGMENTS
    channels: Sequence[str] = CHANNELS
    countries: Sequence[str] = COUNTRIES
    added: Sequence[AddedFeature] = ()
    blocks: Sequence[FeatureBlock] = ()

    @property
    def time_features(self) -> list[str]:
        """Names of the inter-order gap and trailing window features."""
        names = ["avg_inter_order_days", "std_inter_order_days"]
        for n in sorted(self.windows):
            names += [f"orders_last_{n}d", f"spend_last_{n}d"]
        return [*names, "ratio_recent_historical"]

    @property
    def built_in(self) -> list[str]:
        """Names of the built-in features."""
        return [
            *RFM_FEATURES,
            *self.time_features,
            *TREND_FEATURES,
            *ATTRIBUTE_FEATURES,
        ]

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [*self.built_in, *(feature.name for feature in self.added)]

    def with_blocks(
        self, spark: SparkSession, blocks: Sequence[FeatureBlock]
    ) -> FeatureSpec:
        """Return a copy with the blocks' features appended; see :mod:`ebbtide.operators.blocks`."""
        added = block_features(spark, blocks, self.names)
        return replace(
            self, added=(*self.added, *added), blocks=(*self.blocks, *blocks)
        )

    def built_by(
        self, spark: SparkSession, blocks: Sequence[FeatureBlock]
    ) -> FeatureSpec:
        """Return a copy that uses ``blocks`` for the same custom features, in the same order."""
        provided = [
            feature.name for feature in block_features(spark, blocks, self.built_in)
        ]
        require_features(self.added, provided)
        return replace(self, blocks=tuple(blocks))

    def describe(self) -> dict:
        """Return the spec as a JSON-serializable dict, excluding ``blocks``."""
        return {name: value for name, value in vars(self).items() if name != "blocks"}

    @classmethod
    def from_description(cls, description: dict) -> FeatureSpec:
        """Deserialize a spec from the output of :meth:`describe`."""
        added = tuple(
            AddedFeature(*feature) for feature in description.get("added", ())
        )
        return cls(**description | {"added": added})


DEFAULT_FEATURES = FeatureSpec()


def rfm_features(
    orders: DataFrame, cutoff: datetime | None, label_days: int | None = None
) -> DataFrame:
    """Compute RFM features per customer, plus ``is_churned`` if ``label_days`` is set."""
    totals = totals_at_cutoffs(orders, [cutoff], (), gaps=False, label_days=label_days)
    label_cols = [] if label_days is None else ["is_churned"]
    return totals.withColumns(rfm_columns()).select(
        "customer_id", *label_cols, *RFM_FEATURES
    )


def time_features(
    orders: DataFrame,
    cutoff: datetime | None,
    windows: Sequence[int] = TRAILING_WINDOWS,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Compute inter-order gap statistics and trailing window activity per customer."""
    totals = totals_at_cutoffs(orders, [cutoff], windows, hot=hot)
    names = FeatureSpec(windows).time_features
    return totals.withColumns(time_columns(windows)).select("customer_id", *names)


def trend_features(
    orders: DataFrame, cutoff: datetime | None, trend_months: int = TREND_MONTHS
) -> DataFrame:
    """Compute monthly order count and spend trends per customer."""
    totals = totals_at_cutoffs(orders, [cutoff], (), trend_months, gaps=False)
    return totals.withColumns(trend_columns(trend_months)).select(
        "customer_id", *TREND_FEATURES
    )


def customer_attributes(
    customers: DataFrame, cutoff: datetime | None, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Compute tenure at the cutoff and encode categories using the vocabularies in ``spec``."""
    profiles = _encode_profiles(customers, spec)
    with_tenure = profiles.withColumn("tenure_days", _tenure_days(timestamp(cutoff)))
    return with_tenure.select("customer_id", *ATTRIBUTE_FEATURES)


def feature_matrix(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: datetime | None,
    spec: FeatureSpec = DEFAULT_FEATURES,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Compute all features at a single cutoff for every customer with order history."""
    snapshots = feature_snapshots(orders, customers, [cutoff], spec, hot=hot)
    return snapshots.select("customer_id", *spec.names)


def feature_snapshots(
    orders: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[datetime | None],
    spec: FeatureSpec = DEFAULT_FEATURES,
    label_days: int | None = None,
    hot: Collection[int] | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Compute all features per ``cutoff`` and customer with history, in one pass over the orders.

    The output keeps ``registration_date``, the sort key for dataset splits. If ``label_days`` is
    set, it also includes ``is_churned`` for that many days after each cutoff. For ``hot`` and
    ``cohort``, see :func:`~ebbtide.operators.totals.totals_at_cutoffs`.
    """
    totals = totals_at_cutoffs(
        orders,
        cutoffs,
        spec.windows,
        spec.trend_months,
        label_days=label_days,
        hot=hot,
        cohort=cohort,
    )
    return _with_added_features(
        features_from_totals(totals, customers, spec), orders, cutoffs, spec
    )


def history_snapshots(
    history: OrderHistory,
    customers: DataFrame,
    cutoffs: Sequence[datetime | None],
    spec: FeatureSpec = DEFAULT_FEATURES,
    label_days: int | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`feature_snapshots` using the history's known data layout and hot keys."""

    def build_snapshots(part: OrderHistory) -> DataFrame:
        base_spec = replace(spec, added=())
        hot = part.hot_accounts
        return feature_snapshots(
            part.orders, customers, cutoffs, base_spec, label_days, hot, cohort
        )

    # A feature block may compare across customers, so it receives the orders from all parts.
    return _with_added_features(
        history.per_customer(build_snapshots), history.orders, cutoffs, spec
    )


def features_from_totals(
    totals: DataFrame, customers: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Derive built-in features from totals per ``cutoff`` and customer, keeping any label."""
    label_cols = [name for name in totals.columns if name == "is_churned"]
    joined = totals.join(_encode_profiles(customers, spec), "customer_id", "left")
    return _select_features(
        joined, ["cutoff", "customer_id", "registration_date", *label_cols], spec
    )


def request_features(
    requests: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Compute features for each distinct request with history, as of its ``reference_date``.

    Orders are filtered to the requested customers before sorting, using an approximate Bloom
    filter if there are too many to broadcast. Custom features raise an error because feature
    blocks require a cutoff shared across customers.
    """
    lookups = as_lookups(requests)
    requested_ids = lookups.select("customer_id")
    if fits_broadcast(requested_ids):
        orders = orders.join(F.broadcast(requested_ids), "customer_id", "left_semi")
    else:
        orders = bloom_semi_join(orders, requested_ids, "customer_id")
    if hot is not None:
        hot = {*hot, *hot_keys(requested_ids, "customer_id")}
    totals = totals_per_lookup(orders, lookups, spec.windows, spec.trend_months, hot)
    return features_from_lookups(totals, lookups, customers, spec)


def as_lookups(requests: DataFrame) -> DataFrame:
    """Drop requests with a null customer or date, and alias ``reference_date`` as ``cutoff``."""
    valid = requests.dropna(subset=["customer_id", "reference_date"])
    return valid.select(
        "request_id", "customer_id", F.col("reference_date").alias("cutoff")
    )


def features_from_lookups(
    totals: DataFrame, lookups: DataFrame, customers: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Derive features from ``totals`` for the :func:`as_lookups` rows that have order history."""
    require_features(spec.added, provided=())
    with_history = totals.filter(F.col("frequency") > 0)
    joined = join_dimension(
        with_history, _encode_profiles(customers, spec), "customer_id", lookups
    )
    features = _select_features(joined, lookups.columns, spec)
    return features.withColumnRenamed("cutoff", "reference_date")


def monthly_activity(
    orders: DataFrame, cutoff: datetime | None, trend_months: int = TREND_MONTHS
) -> DataFrame:
    """Return the zero-filled monthly series underlying the trends, per customer with history."""
    first_month = F.lit(cutoff and first_trend_month(cutoff, trend_months)).cast("int")
    month = F.col("month")
    series = [
        F.struct(
            F.count_if(month == index).alias("monthly_orders"),
            null_to_zero(F.sum(F.when(month == index, F.col("total_value")))).alias(
                "monthly_spend"
            ),
        )
        for index in range(trend_months)
    ]
    first_day = month_start(first_month + F.col("month_index")).alias("month_start")
    return (
        orders.filter(F.col("order_date") < timestamp(cutoff))
        .withColumn("month", month_number(F.col("order_date")) - first_month)
        .groupBy("customer_id")
        .agg(F.array(*series).alias("series"))
        .select("customer_id", F.posexplode("series").alias("month_index", "totals"))
        .select("customer_id", "month_index", first_day, "totals.*")
    )


def late_order_impact(orders: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Find customers with late-arriving orders, placed but not yet loaded before the cutoff.

    The ``_known`` columns show what a job running at the cutoff would actually have seen.
    """
    cutoff_ts = timestamp(cutoff)
    is_loaded = F.col("loaded_at") < timestamp(cutoff)
    return (
        orders.filter(F.col("order_date") < cutoff_ts)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if(is_loaded).alias("frequency_known"),
            whole_days(F.max("order_date"), cutoff_ts).alias("recency"),
            whole_days(F.max(F.when(is_loaded, F.col("order_date"))), cutoff_ts).alias(
                "recency_known"
            ),
        )
        .filter(F.col("frequency_known") < F.col("frequency"))
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot feature columns into rows of ``feature_no`` (index in ``features``) and ``value``.

    Unpivoting multiplies the row count, so features are keyed by index: grouping by integers is
    faster than grouping by names.
    """
    values = F.array(*[F.col(name).cast("double") for name in features])
    return df.select(*id_cols, F.posexplode(values).alias("feature_no", "value"))


def feature_name(features: Sequence[str]) -> Column:
    """Map a ``feature_no`` index to its ``feature`` name."""
    return nested_literal(list(features), "array<string>")[F.col("feature_no")].alias(
        "feature"
    )


def recency() -> Column:
    """Return whole days since the last order, computed from totals."""
    return whole_days(F.col("last_order"), F.col("cutoff"))


def orders_in_window(window_days: int) -> Column:
    """Return the order count for a trailing window, read from totals."""
    return null_to_zero(F.col(f"orders_{window_days}d"))


def rfm_columns() -> dict[str, Column]:
    """Build recency and monetary expressions over totals, which already include ``frequency``."""
    return {
        "recency": recency(),
        "monetary": null_to_zero(rounded_money(F.col("spend"))),
        "avg_order_value": rounded_money(F.col("spend"), divisor=F.col("n_amounts")),
        "max_order_value": F.col("max_amount"),
    }


def time_columns(windows: Sequence[int]) -> dict[str, Column]:
    """Build inter-order gap and trailing window expressions over totals.

    ``ratio_recent_historical`` compares the 30- and 90-day windows, and is 0 if either is missing.
    """
    n_gaps = (F.col("frequency") - 1).cast("double")
    gap_sum = F.col("gap_sum")
    variance_numerator = n_gaps * F.col("gap_squares") - gap_sum * gap_sum
    scaled_stddev = F.sqrt(
        F.try_divide(variance_numerator * 100**2, n_gaps * (n_gaps - 1))
    )
    columns = {
        "avg_inter_order_days": null_to_zero(rounded_ratio(gap_sum, n_gaps, 2)),
        "std_inter_order_days": null_to_zero(F.rint(scaled_stddev) / 100),
        "ratio_recent_historical": F.lit(0.0),
    }
    for n in windows:
        columns[f"orders_last_{n}d"] = orders_in_window(n)
        columns[f"spend_last_{n}d"] = null_to_zero(rounded_money(F.col(f"spend_{n}d")))
    if {30, 90} <= set(windows):
        orders_30d = columns["orders_last_30d"]
        orders_90d = columns["orders_last_90d"]
        columns["ratio_recent_historical"] = rounded_ratio(
            orders_30d, orders_90d + 1, 4
        )
    return columns


def trend_columns(trend_months: int) -> dict[str, Column]:
    """Build least-squares slope and period-over-period expressions over totals.

    Despite its name, ``spend_change_ratio`` compares order counts: the recent monthly mean divided
    by one plus the earlier monthly mean. The earlier mean is 0 unless the trend window covers the
    entire earlier period.
    """
    slope_divisor = max(trend_months * (trend_months**2 - 1) // 6, 1)
    recent_months = min(RECENT_MONTHS, trend_months)
    recent_orders = null_to_zero(F.col("orders_recent"))
    earlier_orders = (
        null_to_zero(F.col("orders_earlier"))
        if trend_months >= 2 * RECENT_MONTHS
        else 0
    )
    return {
        "order_frequency_slope": rounded_ratio(
            null_to_zero(F.col("orders_trend")), slope_divisor, 6
        ),
        "spend_slope": rounded_money(
            null_to_zero(F.col("spend_trend")), 6, slope_divisor
        ),
        "rolling_avg_orders_3m": rounded_ratio(recent_orders, recent_months, 4),
        "spend_change_ratio": rounded_ratio(
            recent_orders * RECENT_MONTHS,
            (earlier_orders + RECENT_MONTHS) * recent_months,
            4,
        ),
    }


def _with_added_features(
    df: DataFrame,
    orders: DataFrame,
    cutoffs: Sequence[datetime | None],
    spec: FeatureSpec,
) -> DataFrame:
    orders_by_cutoff = dict.fromkeys(sorted(set(cutoffs) - {None}), orders)
    return with_block_features(df, orders_by_cutoff, spec.blocks, spec.added)


def _encode_profiles(customers: DataFrame, spec: FeatureSpec) -> DataFrame:
    return customers.select(
        "customer_id",
        "registration_date",
        ordinal_code(F.col("segment"), spec.segments).alias("segment_encoded"),
        ordinal_code(F.col("marketing_channel"), spec.channels).alias(
            "channel_encoded"
        ),
        ordinal_code(F.col("country"), spec.countries).alias("country_encoded"),
    )


def _tenure_days(cutoff: Column) -> Column:
    return clip_lower(whole_days(F.col("registration_date"), cutoff), 0)


def _select_features(
    df: DataFrame, key_cols: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Compute and select the built-in features from totals joined to customer profiles.

    Nulls are filled with 0, so a missing profile is encoded as 0 while an unknown category is -1.
    """
    feature_exprs = {
        **rfm_columns(),
        **time_columns(spec.windows),
        **trend_columns(spec.trend_months),
        "tenure_days": _tenure_days(F.col("cutoff")),
    }
    return (
        df.withColumns(feature_exprs)
        .select(*key_cols, *spec.built_in)
        .fillna(0, spec.built_in)
    )
