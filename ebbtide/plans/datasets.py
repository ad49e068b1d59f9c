"""Train/test splits, training sets and validation folds for model training.

Each query's ``spec`` sets the churn period, the test fraction, the snapshots and the folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.literals import create_literal_df
from ebbtide.operators import datasets
from ebbtide.operators.datasets import DEFAULT_DATASET, DatasetSpec
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.plans.churn import CHURN_LABELS_SQL


def interleaved_split(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Assign every fifth customer with history to the test set, in registration order.

    The split is deterministic, and both sets span the same registration dates.
    """
    split = _split_customers(spark, data_dir, spec)
    return split.select("customer_id", "registration_date", "row_no", "split_name")


INTERLEAVED_SPLIT_SQL = f"""
    SELECT customer_id, registration_date,
        row_number() OVER (ORDER BY registration_date, customer_id) AS row_no,
        if(row_no % 5 = 0, 'test', 'train') AS split_name
    FROM ({sql.CURRENT_CUSTOMERS}) LEFT JOIN shop_customers USING (customer_id)
"""
_IS_TRAINING_CUSTOMER = f"""
    customer_id IN (SELECT customer_id FROM ({INTERLEAVED_SPLIT_SQL}) WHERE split_name = 'train')
"""


def labelled_dataset(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Return the split, churn label and 22 features for every customer with history.

    Training, drift checks and evaluation all use this table, so they share the same test set.
    """
    return datasets.labelled_dataset(
        *shop.load_feature_inputs(spark, data_dir), spec
    ).drop("registration_date")


_SPLIT_LABELS = sql.labelled(
    f"SELECT customer_id, {sql.CUTOFF} AS cutoff, split_name FROM ({INTERLEAVED_SPLIT_SQL})"
)
LABELLED_DATASET_SQL = (
    f"SELECT * EXCLUDE (cutoff) FROM ({sql.with_features(_SPLIT_LABELS)})"
)


def augmented_training_set(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Build the training set from the cutoff and five earlier snapshots, 30 days apart.

    Including the same customers across seasons keeps the model from overfitting to one quarter.
    Each row is labelled using the 90 days after its own cutoff.
    """
    return datasets.training_data(
        *shop.load_feature_inputs(spark, data_dir), spec
    ).augmented


AUGMENTED_TRAINING_SET_SQL = sql.with_features(sql.labelled(f"""
        SELECT snapshot, customer_id, cutoff FROM ({sql.SNAPSHOT_CUSTOMERS})
        WHERE {_IS_TRAINING_CUSTOMER}
    """))


def fold_cutoffs(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Return three evenly spaced validation cutoffs within the training customers' history.

    Each has a full churn period of orders before and after it. Raises if the history is too short.
    """
    folds = datasets.place_folds(_split_customers(spark, data_dir, spec), spec)
    timestamp_ddl = ", ".join(
        f"{name} timestamp_ntz" for name in datasets.Fold._fields[1:]
    )
    return create_literal_df(
        spark, [fold._asdict() for fold in folds], f"fold int, {timestamp_ddl}"
    )


FOLD_CUTOFFS_SQL = f"""
    SELECT n::INT AS fold, usable_start, usable_end,
        usable_start + to_microseconds(n * (epoch_us(usable_end) - epoch_us(usable_start)) // 4)
            AS cutoff,
        cutoff + INTERVAL 90 DAY AS label_end
    FROM range(1, 4) t(n), (
        SELECT min(order_date) + INTERVAL 90 DAY AS usable_start,
            max(order_date) - INTERVAL 90 DAY AS usable_end
        FROM ({sql.ORDERS}) WHERE {_IS_TRAINING_CUSTOMER}
    )
    WHERE usable_start < usable_end
"""


def walk_forward_folds(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Build labelled features at each fold's cutoff, holding out the newest 20% of customers.

    Hyperparameters are thus validated on later-registered customers at earlier cutoffs, never on
    the test set. Folds with too few samples are logged and skipped.
    """
    return datasets.walk_forward_folds(*shop.load_feature_inputs(spark, data_dir), spec)


_FOLD_ASSIGNMENTS = f"""
    SELECT fold, customer_id, cutoff,
        if(place <= 4 * size // 5, 'train', 'validation') AS fold_role
    FROM (
        SELECT *, count(*) OVER (PARTITION BY fold) AS size,
            row_number() OVER (PARTITION BY fold ORDER BY registration_date, customer_id) AS place
        FROM ({sql.customers_as_of(FOLD_CUTOFFS_SQL)}) LEFT JOIN shop_customers USING (customer_id)
        WHERE {_IS_TRAINING_CUSTOMER}
    )
    WHERE 4 * size // 5 >= 10 AND size - 4 * size // 5 >= 5
"""
WALK_FORWARD_FOLDS_SQL = sql.with_features(sql.labelled(_FOLD_ASSIGNMENTS))


def label_summary(
    spark: SparkSession, data_dir: str, *, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Report the row count and churn rate of every dataset used for training and tuning.

    Large differences in churn rate suggest a skewed split or seasonality in the labels.
    """
    history = shop.load_order_history(spark, data_dir)
    return datasets.dataset_summary(history, shop.customers(spark, data_dir), spec)


LABEL_SUMMARY_SQL = f"""
    WITH augmented AS ({AUGMENTED_TRAINING_SET_SQL})
    SELECT dataset, dataset_no, count(*) AS n_rows, sum(is_churned)::BIGINT AS churned,
        avg(is_churned) AS churn_rate
    FROM (
        SELECT 'labels' AS dataset, 0 AS dataset_no, is_churned FROM ({CHURN_LABELS_SQL})
        UNION ALL SELECT split_name, 0, is_churned FROM ({_SPLIT_LABELS})
        UNION ALL SELECT 'augmented', 0, is_churned FROM augmented
        UNION ALL SELECT 'snapshot', snapshot, is_churned FROM augmented WHERE snapshot > 0
        UNION ALL SELECT 'fold_' || fold_role, fold, is_churned FROM ({sql.labelled(_FOLD_ASSIGNMENTS)})
    )
    GROUP BY dataset, dataset_no
"""


def _split_customers(
    spark: SparkSession, data_dir: str, spec: DatasetSpec
) -> DataFrame:
    history = shop.load_order_history(spark, data_dir)
    return datasets.split_customers(history, shop.customers(spark, data_dir), spec)
