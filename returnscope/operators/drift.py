"""Feature drift between a model's training data and new order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.operators.distributions import Distribution
from returnscope.operators.frames import (
    COLUMN_NAME,
    add_missing_column_rows,
    unpivot_as_strings,
    union_with_tag,
)
from returnscope.operators.matrix import FeatureSet
from returnscope.operators.ordered import OrderedGroups, sum_of
from returnscope.sources.scratch import checkpoint, stage_as_parquet

_DATASETS = ("train", "new")


def measure_drift(
    train_df: DataFrame, new_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Return one row per feature with a drift ``distance`` from 0 to 1.

    Categorical features use total variation distance, with null as its own category, and
    ``unseen_count`` counts new rows whose value is absent from training. Numeric features use
    the exact Kolmogorov-Smirnov distance and also report both means. Missing flags and numbers
    are filled with 0. The distance is null if either dataset is empty.
    """
    datasets = {
        "train": train_df.select(features.columns),
        "new": new_df.select(features.columns),
    }
    combined_df = stage_as_parquet(
        union_with_tag(datasets, "side").fillna(0, features.columns)
    )
    row_counts = dict(combined_df.groupBy("side").count().collect())
    sizes = {
        dataset: F.lit(row_counts.get(dataset, 0)).cast("bigint")
        for dataset in _DATASETS
    }

    def abs_proportion_diff(train_count: Column, new_count: Column) -> Column:
        return F.abs(
            F.try_divide(train_count, sizes["train"])
            - F.try_divide(new_count, sizes["new"])
        )

    category_counts_df = _count_values_by_dataset(
        unpivot_as_strings(combined_df, features.categorical, keep=["side"])
    )
    categorical_drift_df = category_counts_df.groupBy(COLUMN_NAME).agg(
        F.sum(abs_proportion_diff(F.col("train"), F.col("new"))).alias("gaps"),
        F.sum(F.when(F.col("train") == 0, F.col("new"))).alias("unseen_count"),
        *(F.sum(dataset).alias(dataset) for dataset in _DATASETS),
    )
    null_diff = abs_proportion_diff(
        *(sizes[dataset] - F.col(dataset) for dataset in _DATASETS)
    )
    total_variation = F.when(
        null_diff.isNotNull(), F.least((F.col("gaps") + null_diff) / 2, F.lit(1.0))
    )
    categorical_drift_df = add_missing_column_rows(
        categorical_drift_df, features.categorical
    ).fillna(0)

    numeric_counts_df = checkpoint(
        _count_values_by_dataset(
            Distribution.of(combined_df, features.numeric, by=["side"]).values
        )
    )
    cumulative = OrderedGroups.of(
        numeric_counts_df, [COLUMN_NAME], ["value"]
    ).accumulate(
        running={f"{dataset}_so_far": sum_of(F.col(dataset)) for dataset in _DATASETS}
    )
    numeric_drift_df = cumulative.rows.groupBy(COLUMN_NAME).agg(
        F.max(abs_proportion_diff(F.col("train_so_far"), F.col("new_so_far"))).alias(
            "distance"
        ),
        *(
            F.expr(f"try_divide(sum({d} * value), sum({d})) AS {d}_mean")
            for d in _DATASETS
        ),
    )
    return (
        categorical_drift_df.withColumn("distance", total_variation)
        .unionByName(
            add_missing_column_rows(numeric_drift_df, features.numeric),
            allowMissingColumns=True,
        )
        .select(
            F.col(COLUMN_NAME).alias("feature"),
            *(sizes[dataset].alias(f"{dataset}_count") for dataset in _DATASETS),
            *(f"{dataset}_mean" for dataset in _DATASETS),
            "unseen_count",
            "distance",
        )
    )


def _count_values_by_dataset(unpivoted_df: DataFrame) -> DataFrame:
    """Count the training rows and new rows for each column and value."""
    counts = (
        F.count_if(F.col("side") == dataset).alias(dataset) for dataset in _DATASETS
    )
    return unpivoted_df.groupBy(COLUMN_NAME, "value").agg(*counts)
