"""Feature drift between a model's training data and new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    try_divide,
    when,
)

from offblock.operators.ranking import running_totals
from offblock.scratch import checkpoint_and_measure

_DATASETS = ("train", "planned")


def feature_drift(
    train: DataFrame,
    planned: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return one row per feature with each dataset's row count and mean, and ``drift`` in [0, 1].

    Drift is the total variation distance for categorical features and the exact Kolmogorov-Smirnov
    distance for numeric ones; it is null if either dataset is empty. Each dataset is scanned once
    and aggregated to value counts.
    """
    kinds = {
        **dict.fromkeys(categorical_cols, "category"),
        **dict.fromkeys(numeric_cols, "numeric"),
    }
    values = inline(
        array(
            *(
                _feature_value_struct(i, *feature)
                for i, feature in enumerate(kinds.items())
            )
        )
    )
    combined = train.select(lit("train").alias("side"), values).unionByName(
        planned.select(lit("planned").alias("side"), values)
    )
    counts = combined.groupBy("slot", "category", "number").agg(
        *(count_if(col("side") == dataset).alias(dataset) for dataset in _DATASETS)
    )
    sum_cols = {f"{dataset}_sum": dataset for dataset in _DATASETS}
    cumulative = running_totals(
        checkpoint_and_measure(counts), ["category", "number"], sum_cols, by=["slot"]
    )

    def abs_proportion_diff(suffix: str) -> Column:
        p_train, p_planned = (
            try_divide(f"{dataset}{suffix}", f"{dataset}_sum_final")
            for dataset in _DATASETS
        )
        return F.abs(p_train - p_planned)

    is_categorical = col("slot") < len(categorical_cols)
    summary = cumulative.groupBy("slot").agg(
        *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in _DATASETS),
        *(_mean(col(dataset)).alias(f"{dataset}_mean") for dataset in _DATASETS),
        when(is_categorical, F.sum(abs_proportion_diff("")) / 2)
        .otherwise(F.max(abs_proportion_diff("_sum")))
        .alias("drift"),
    )
    # Emit a row for every feature, even if both datasets are empty.
    kind_map = map_from_arrays(lit(list(kinds)), lit(list(kinds.values())))
    features = train.sparkSession.range(1).select(posexplode(kind_map))
    report = (
        features.toDF("slot", "feature", "kind")
        .join(summary, "slot", "left")
        .drop("slot")
    )
    # Floating-point error can push a sum of proportions slightly above 1.
    drift = when(col("drift") > 1, 1.0).otherwise(col("drift"))
    return report.fillna(0, [f"{dataset}_rows" for dataset in _DATASETS]).withColumn(
        "drift", drift
    )


def _feature_value_struct(feature_idx: int, name: str, kind: str) -> Column:
    value, null = col(name), lit(None)
    category, number = (value, null) if kind == "category" else (null, value)
    return struct(
        lit(feature_idx).alias("slot"),
        category.cast("string").alias("category"),
        number.cast("double").alias("number"),
    )


def _mean(count: Column) -> Column:
    return try_divide(F.sum(when(count > 0, col("number") * count)), F.sum(count))
