"""DuckDB SQL equivalents of the queries in ``evaluation``."""

SCORES_WITH_DISTANCE = """
SELECT *, true_label IS NOT NULL AND coalesce(isfinite(prediction), false) AS judged,
       CASE label_name WHEN 'month' THEN 12 WHEN 'hour' THEN 24 END AS period,
       abs(TRY_CAST(trunc(prediction) AS HUGEINT) - true_label) % period AS apart,
       least(apart, period - apart)::INT AS distance,
       CASE WHEN true_label >= 0 THEN probability[true_label::BIGINT + 1] END AS true_probability
FROM model_scores
"""

HIT_RATE_AGGREGATES = """
    count(*) AS scored_rows, 100 * avg((prediction = true_label)::INT) AS exact_pct,
    100 * avg((distance <= 1)::INT) AS within1_pct, 100 * avg((distance <= 2)::INT) AS within2_pct
"""

_VALID_SCORES = f"SELECT * FROM ({SCORES_WITH_DISTANCE}) WHERE judged"
_RMSE = "sqrt(avg((prediction - true_label) ** 2)) AS rmse"
_ROUNDED_ACCURACY = (
    "100 * avg((round(prediction) = true_label)::INT) AS rounded_accuracy_pct"
)


def _cyclic_evaluation_sql(label_name: str, min_label: int, max_label: int) -> str:
    return f"""
    SELECT model_name, {HIT_RATE_AGGREGATES},
           100 * avg(true_probability) FILTER (NOT isnan(true_probability)) AS true_prob_pct
    FROM ({_VALID_SCORES}) WHERE label_name = '{label_name}' AND true_label BETWEEN {min_label} AND {max_label}
    GROUP BY model_name"""


CYCLIC_DISTANCE = f"""
SELECT score_id, CASE WHEN judged THEN prediction = true_label END AS correct, distance
FROM ({SCORES_WITH_DISTANCE})
"""

TRUE_CLASS_PROBABILITY = (
    f"SELECT score_id, true_label, true_probability FROM ({SCORES_WITH_DISTANCE})"
)

MODEL_ACCURACY = f"""
SELECT model_name, label_name, count(*) AS scored_rows,
       count(*) FILTER (prediction = true_label) AS correct_rows,
       avg((prediction = true_label)::INT) AS accuracy,
       list_max(map_values(histogram(true_label))) / count(*) AS majority_share
FROM ({_VALID_SCORES}) GROUP BY ALL
"""

OVERALL_ACCURACY = f"""
SELECT count(*) AS scored_rows, avg((prediction = true_label)::INT) AS accuracy FROM ({_VALID_SCORES})
"""

CYCLIC_EVAL_MONTH = _cyclic_evaluation_sql("month", 1, 12)

CYCLIC_EVAL_HOUR = _cyclic_evaluation_sql("hour", 0, 23)

REGRESSION_METRICS = f"""
SELECT model_name, label_name, count(*) AS scored_rows, {_RMSE}, {_ROUNDED_ACCURACY}
FROM ({_VALID_SCORES}) GROUP BY ALL
"""

OVERALL_RMSE = f"SELECT count(*) AS scored_rows, {_RMSE} FROM ({_VALID_SCORES})"

OVERALL_ROUNDED_ACCURACY = (
    f"SELECT count(*) AS scored_rows, {_ROUNDED_ACCURACY} FROM ({_VALID_SCORES})"
)

CONFUSION_MATRIX = f"""
SELECT DISTINCT model_name, label_name, true_label, predicted,
       count(*) OVER (PARTITION BY model_name, label_name, true_label, predicted) AS scored_rows,
       scored_rows / count(*) OVER (PARTITION BY model_name, label_name, true_label)
           AS share_of_true,
       scored_rows / count(*) OVER (PARTITION BY model_name, label_name, predicted)
           AS share_of_predicted
FROM (SELECT *, TRY_CAST(round(prediction) AS BIGINT) AS predicted FROM ({_VALID_SCORES}))
"""

PROBABILITY_CALIBRATION = f"""
SELECT model_name, label_name, least(floor(10 * confidence), 9)::INT AS band,
       count(*) AS scored_rows, avg(confidence) AS mean_confidence,
       avg((prediction = true_label)::INT) AS accuracy
FROM (
    SELECT *, probability[TRY_CAST(prediction + 1 AS INT)] AS confidence
    FROM ({_VALID_SCORES}) WHERE prediction = floor(prediction) AND prediction >= 0
)
WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL
"""
