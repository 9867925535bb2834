"""DuckDB reference SQL for the training set queries."""

from platewise.queries.common_sql import (
    FEATURE_NAMES,
    KEY,
    LABEL,
    unpivot_features,
    decile,
    decile_edges,
    feature_medians,
    names,
    taken,
)
from platewise.schema import FEATURES

_TAKEN = taken("silver_pitches")

TRAINING_SET = f"SELECT {KEY}, {names(FEATURES)}, is_strike FROM {_TAKEN}"

PITCH_CALL_LABELS = f"""
    SELECT pitch_call, {LABEL} AS actual_is_strike,
           actual_is_strike IS NULL AND upper(regexp_replace(coalesce(pitch_call, ''), '[^a-zA-Z]', '', 'g'))
               IN ('STRIKECALLED', 'BALLCALLED', 'BALLINDIRT') AS near_miss,
           count(*) AS pitches, count(*) / (SELECT count(*) FROM silver_pitches) AS share
    FROM silver_pitches GROUP BY pitch_call"""

LABEL_BALANCE = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (is_strike = 1) AS called_strikes,
           count(*) FILTER (is_strike = 0) AS called_balls, avg(is_strike) AS strike_rate,
           count(*) FILTER (len([v FOR v IN [{names(FEATURES)}] IF NOT isnan(v)]) < 19) AS incomplete_rows
    FROM {_TAKEN}"""

CLASS_WEIGHTS = f"""
    WITH counts AS (
        SELECT count(*) FILTER (is_strike = 0) AS balls, count(*) FILTER (is_strike = 1) AS strikes,
               (count(*) + 3) // 4 AS held, greatest(count(*), 1) AS n
        FROM {_TAKEN}),
    quotas AS (
        SELECT (2 * held * balls + n) // (2 * n) AS test_balls, held - test_balls AS test_strikes,
               balls - test_balls AS train_balls, strikes - test_strikes AS train_strikes
        FROM counts)
    SELECT unnest([0, 1]) AS is_strike, unnest([train_balls, train_strikes]) AS train_rows,
           unnest([test_balls, test_strikes]) AS test_rows,
           unnest(IF(least(train_balls, train_strikes) > 0, [1, train_balls / train_strikes], NULL)) AS weight
    FROM quotas"""

FEATURE_MEDIANS = f"""
    SELECT feature, coalesce(n_values, 0) AS n_values, median_value
    FROM {FEATURE_NAMES} LEFT JOIN {feature_medians(_TAKEN, "feature")} USING (feature)"""

FEATURE_PROFILE = f"""
    SELECT feature, is_strike, count(*) - count(feature_value) AS null_values,
           count(*) FILTER (isnan(feature_value)) AS nan_values,
           count(*) FILTER (isinf(feature_value)) AS infinite_values, count(v) AS finite_values,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
    FROM (SELECT *, IF(isfinite(feature_value), feature_value, NULL) AS v FROM {unpivot_features(_TAKEN)})
    GROUP BY feature, is_strike"""

FEATURE_DRIFT = f"""
    WITH sides AS (SELECT *, 'old' AS side FROM silver_pitches UNION ALL SELECT *, 'new' FROM silver_updates),
    binned AS (
        SELECT feature, side, {decile("feature_value")} AS bin FROM {unpivot_features(taken("sides"))}
        LEFT JOIN {decile_edges(unpivot_features(_TAKEN), "feature", "feature_value")} USING (feature)),
    counts AS (
        SELECT feature, bin, count(*) FILTER (side = 'old') AS a, count(*) FILTER (side = 'new') AS b
        FROM (SELECT feature, unnest(range(-1, 10)) AS bin FROM {FEATURE_NAMES})
        LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin),
    shares AS (
        SELECT *, (a + 0.5) / (sum(a) OVER w + 5.5) AS p, (b + 0.5) / (sum(b) OVER w + 5.5) AS q
        FROM counts WINDOW w AS (PARTITION BY feature))
    SELECT feature, sum((q - p) * ln(q / p)) AS psi, sum(a) FILTER (bin = -1) / nullif(sum(a), 0) AS old_missing_rate,
           sum(b) FILTER (bin = -1) / nullif(sum(b), 0) AS new_missing_rate
    FROM shares GROUP BY feature"""
