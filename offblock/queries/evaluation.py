"""Evaluate logged model scores against actual flight outcomes."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import leaderboards, outcomes, roc
from offblock.operators.categories import CODES
from offblock.queries.inputs import SCORED_FLIGHTS_SQL, read_scored_flights
from offblock.sources.tables import read_table

_MODEL_KEY = ["model_id"]


def _compute_model_metrics(
    spark: SparkSession, data_dir: str, within: tuple[str, ...] = ()
) -> DataFrame:
    group_cols = [*_MODEL_KEY, *within]
    return roc.compute_model_metrics(
        roc.score_counts(read_scored_flights(spark, data_dir, within), group_cols),
        group_cols,
    )


def _with_metrics_sql(group_by: str = "model_id") -> str:
    """Build a WITH clause whose ``quality`` CTE derives AUC from the positive-class rank sum."""
    return f"""
    WITH {SCORED_FLIGHTS_SQL},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM scored
    ),
    cells AS (
        SELECT {group_by}, count(*) AS rows_scored, sum(mean_rank) FILTER (delayed = 1) AS rank_sum,
               count(*) FILTER (delayed = 0 AND prediction = 0) AS tn,
               count(*) FILTER (delayed = 0 AND prediction = 1) AS fp,
               count(*) FILTER (delayed = 1 AND prediction = 0) AS fn,
               count(*) FILTER (delayed = 1 AND prediction = 1) AS tp
        FROM ranked GROUP BY ALL
    ),
    quality AS (
        SELECT *, tp + fn AS positives, tn + fp AS negatives,
               (rank_sum - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc,
               (tp + tn) / rows_scored AS accuracy,
               tn / greatest(tn + fn, 1) AS precision_on_time,
               tn / greatest(tn + fp, 1) AS recall_on_time,
               tp / greatest(tp + fp, 1) AS precision_delayed,
               tp / greatest(tp + fn, 1) AS recall_delayed,
               (if(tn = 0, 0, negatives * 2 / (1 / precision_on_time + 1 / recall_on_time))
                + if(tp = 0, 0, positives * 2 / (1 / precision_delayed + 1 / recall_delayed)))
                   / rows_scored AS weighted_f1
        FROM cells
    )"""


def delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded probability, predicted class and actual label for each logged score."""
    scored_df = read_scored_flights(spark, data_dir, CODES)
    return outcomes.format_predictions(scored_df, ["flight_id", *_MODEL_KEY, *CODES])


DELAY_PROBABILITY_SQL = f"""
WITH {SCORED_FLIGHTS_SQL}
SELECT flight_id, model_id, airline, origin, dest,
       round(score::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS prob_delay,
       prediction::DOUBLE AS prediction, delayed::FLOAT AS delayed
FROM scored"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return outcomes.confusion_matrix(read_scored_flights(spark, data_dir), _MODEL_KEY)


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_FLIGHTS_SQL}
SELECT model_id, delayed::FLOAT AS delayed, prediction::DOUBLE AS prediction, count(*) AS count
FROM scored GROUP BY ALL"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, per-class precision and recall, and weighted F1."""
    return outcomes.classification_metrics(
        read_scored_flights(spark, data_dir), _MODEL_KEY
    )


CLASSIFICATION_METRICS_SQL = f"""{_with_metrics_sql()}
SELECT model_id, tn, fp, fn, tp, accuracy, precision_on_time, recall_on_time, precision_delayed,
       recall_delayed, weighted_f1
FROM quality"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delay rates to show how class balancing inflates scores."""
    return outcomes.calibration(read_scored_flights(spark, data_dir), _MODEL_KEY)


SCORE_CALIBRATION_SQL = f"""
WITH {SCORED_FLIGHTS_SQL}
SELECT model_id, len([i FOR i IN range(1, 10) IF score >= i / 10])::INT AS band,
       count(*) AS rows_scored, avg(score) AS mean_score, avg(delayed) AS delayed_share
FROM scored GROUP BY 1, 2"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _compute_model_metrics(spark, data_dir).select(
        *_MODEL_KEY, "positives", "negatives", "auc"
    )


ROC_AUC_SQL = (
    f"{_with_metrics_sql()} SELECT model_id, positives, negatives, auc FROM quality"
)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC curve, for choosing a decision threshold."""
    return roc.roc_curve(
        roc.score_counts(read_scored_flights(spark, data_dir), _MODEL_KEY), _MODEL_KEY
    )


ROC_CURVE_SQL = f"""
WITH {SCORED_FLIGHTS_SQL}
SELECT DISTINCT model_id, score AS threshold,
       sum(delayed) OVER from_the_top::BIGINT AS tp,
       sum(1 - delayed) OVER from_the_top::BIGINT AS fp,
       tp / nullif(sum(delayed) OVER model, 0) AS tpr,
       fp / nullif(sum(1 - delayed) OVER model, 0) AS fpr,
       tp / (tp + fp) AS precision_delayed
FROM scored
WINDOW model AS (PARTITION BY model_id),
       from_the_top AS (PARTITION BY model_id ORDER BY score DESC)"""


def metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics per model and airline."""
    return _compute_model_metrics(spark, data_dir, within=("airline",)).select(
        *_MODEL_KEY,
        "airline",
        "rows_scored",
        "positives",
        "accuracy",
        "recall_delayed",
        "auc",
    )


METRICS_BY_AIRLINE_SQL = f"""{_with_metrics_sql("model_id, airline")}
SELECT model_id, airline, rows_scored, positives, accuracy, recall_delayed, auc FROM quality"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged models by AUC within each family, including hyperparameters and metrics."""
    settings_df = read_table(spark, data_dir, "model_settings")
    ranked_df = leaderboards.with_family_rank(
        settings_df.join(_compute_model_metrics(spark, data_dir), _MODEL_KEY),
        _MODEL_KEY,
    )
    leading_cols = [*_MODEL_KEY, "model_family", "family_rank"]
    param_cols = [
        col_name for col_name in settings_df.columns if col_name not in leading_cols
    ]
    return ranked_df.select(
        *leading_cols, *param_cols, "rows_scored", *leaderboards.HEADLINE_METRICS
    )


MODEL_LEADERBOARD_SQL = f"""{_with_metrics_sql()}
SELECT model_id, model_family,
       row_number() OVER (
           PARTITION BY model_family ORDER BY auc DESC NULLS LAST, model_id
       )::INT AS family_rank,
       reg_param, elastic_net_param, num_trees, max_depth, max_iter,
       rows_scored, auc, accuracy, precision_on_time, recall_on_time, weighted_f1
FROM quality JOIN model_settings USING (model_id)"""


def best_model_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best logged model in each family and rank the selected models by AUC."""
    settings_df = read_table(spark, data_dir, "model_settings")
    return leaderboards.select_best_per_family(
        settings_df.join(_compute_model_metrics(spark, data_dir), _MODEL_KEY)
    )


BEST_MODEL_PER_FAMILY_SQL = f"""{_with_metrics_sql()},
winners AS (
    SELECT model_family, count(*) AS candidates,
           first(model_id ORDER BY auc DESC, model_id) AS model_id, max(auc) AS auc
    FROM quality JOIN model_settings USING (model_id)
    WHERE auc IS NOT NULL GROUP BY model_family
)
SELECT *, row_number() OVER (ORDER BY auc DESC, model_id)::INT AS overall_rank FROM winners"""
