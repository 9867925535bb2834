"""DuckDB reference SQL for the tuning trial queries."""

from platewise.queries.common_sql import (
    ACCURACY,
    BRIER,
    LOG_LOSS,
    auc,
    decile,
    decile_edges,
    names,
)
from platewise.schema import BOOSTING_PARAMETERS

_VALID_SCORES = "(FROM trial_scores WHERE strike_probability BETWEEN 0 AND 1 AND NOT isnan(strike_probability))"

TRIAL_ROC_AUC = f"""
    SELECT trial_id, count(*) FILTER (usable AND is_strike = 1) AS positives,
           count(*) FILTER (usable AND is_strike = 0) AS negatives,
           count(example_id) - positives - negatives AS skipped, auc
    FROM tuning_trials
    LEFT JOIN (SELECT *, strike_probability BETWEEN 0 AND 1 AND NOT isnan(strike_probability) AS usable
               FROM trial_scores) USING (trial_id)
    LEFT JOIN {auc(_VALID_SCORES, "trial_id")} USING (trial_id) GROUP BY trial_id, auc"""

TRIAL_LOSSES = f"""
    SELECT trial_id, count(example_id) AS examples, {LOG_LOSS} AS log_loss, {BRIER} AS brier, {ACCURACY} AS accuracy
    FROM tuning_trials LEFT JOIN {_VALID_SCORES} USING (trial_id) GROUP BY trial_id"""

BEST_TRIAL = f"""
    SELECT study_id, trial_id, trial_no, auc AS best_test_auc, count(*) OVER (PARTITION BY study_id) AS trials_compared,
           {names(BOOSTING_PARAMETERS)}
    FROM tuning_trials JOIN {auc(_VALID_SCORES, "trial_id")} USING (trial_id) WHERE auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY auc DESC, trial_no, trial_id) = 1"""

THRESHOLD_SWEEP = f"""
    SELECT trial_id, cut_percent,
           count(*) FILTER (says_strike AND is_strike = 1) AS true_strikes,
           count(*) FILTER (says_strike AND is_strike = 0) AS false_strikes,
           count(*) FILTER (NOT says_strike AND is_strike = 0) AS true_balls,
           count(*) FILTER (NOT says_strike AND is_strike = 1) AS false_balls,
           (true_strikes + true_balls) / count(*) AS accuracy
    FROM (SELECT *, strike_probability >= cut_percent::double / 100 AS says_strike
          FROM (SELECT *, unnest(range(0, 101, 5))::int AS cut_percent FROM {_VALID_SCORES}))
    GROUP BY trial_id, cut_percent"""

CALIBRATION_CURVE = f"""
    SELECT trial_id, {decile("strike_probability")} AS bin, count(*) AS examples,
           avg(strike_probability) AS mean_predicted, avg(is_strike) AS observed_rate
    FROM {_VALID_SCORES} JOIN {decile_edges(_VALID_SCORES, "trial_id", "strike_probability")} USING (trial_id) GROUP BY ALL"""
