"""DuckDB reference SQL for the gold layer queries."""

from platewise.queries.common_sql import (
    ACCURACY,
    ALL_SILVER_VERSIONS,
    BRIER,
    GOLD_COLUMNS,
    KEY,
    LABEL,
    LOG_LOSS,
    PREDICTION,
    SCORES,
    auc,
    decile,
    decile_edges,
    deduplicate_records,
    model_id,
    newest,
    same_key,
    score_rows,
    score_with_alias,
    taken,
)
from platewise.schema import FEATURES, GOLD_IDENTIFIERS

SCORE_TO_GOLD = f"SELECT {GOLD_COLUMNS} FROM {score_with_alias('prod', newest(ALL_SILVER_VERSIONS))}"

SCORE_EXISTING_SILVER = f"""
    WITH s AS MATERIALIZED (SELECT *, 2 AS scored_in_run FROM {deduplicate_records("bronze_records")}),
    silver AS (
        FROM s UNION ALL BY NAME
        SELECT *, 1 AS scored_in_run FROM {newest("silver_pitches")} t ANTI JOIN s ON {same_key("t", "s")})
    SELECT {KEY}, pitch_call, {SCORES}, scored_in_run FROM {score_with_alias("prod", "silver")}"""

PROMOTE_CHALLENGER = f"""
    WITH latest AS MATERIALIZED {newest(ALL_SILVER_VERSIONS)},
    assigned AS (
        SELECT *, {model_id("prod")} AS model_id FROM (FROM latest INTERSECT FROM silver_pitches)
        UNION ALL
        SELECT *, coalesce({model_id("challenger")}, {model_id("prod")}) FROM (FROM latest EXCEPT FROM silver_pitches))
    SELECT {KEY}, pitch_call, {SCORES} FROM {score_rows("assigned")}"""

_PER_DATE = f"""(
    SELECT game_date, count(*) AS n, sum({PREDICTION})::bigint AS strikes, avg(strike_probability) AS mean,
           max(model_version) AS model_version FROM {{}} GROUP BY game_date)"""

RESCORE_HISTORY = f"""
    SELECT coalesce(b.game_date, a.game_date) AS game_date, coalesce(b.n, 0) AS rows_before,
           coalesce(a.n, 0) AS rows_after, coalesce(b.strikes, 0) AS strikes_before,
           coalesce(a.strikes, 0) AS strikes_after, b.mean AS mean_probability_before,
           a.mean AS mean_probability_after, a.model_version
    FROM {_PER_DATE.format("gold_history")} b
    FULL JOIN {_PER_DATE.format(score_with_alias("prod", newest("silver_pitches")))} a
    ON a.game_date IS NOT DISTINCT FROM b.game_date"""

GOLD_MERGE_UPDATES = f"""
    WITH s AS MATERIALIZED (SELECT {KEY}, pitch_call, {SCORES} FROM {score_with_alias("prod", newest("silver_updates"))}),
    t AS (SELECT {KEY}, pitch_call, {SCORES} FROM gold_history)
    SELECT t.*, 'kept' AS merge_action FROM t ANTI JOIN s ON {same_key("t", "s")}
    UNION ALL SELECT s.*, 'updated' FROM t JOIN s ON {same_key("t", "s")}
    UNION ALL SELECT s.*, 'inserted' FROM s ANTI JOIN t ON {same_key("t", "s")}"""

GOLD_ACROSS_PROMOTIONS = f"""
    WITH prod AS (
        FROM alias_changes JOIN model_versions USING (model_id)
        WHERE model_name = 'strike_predictor' AND alias_name = 'prod'),
    assigned AS (
        SELECT *, coalesce(
            (SELECT IF(removed, NULL, model_id) FROM prod WHERE changed_at <= silver_processed_time
             ORDER BY changed_at DESC, change_id DESC LIMIT 1),
            (SELECT model_id FROM prod WHERE changed_at > silver_processed_time AND NOT removed
             ORDER BY changed_at, change_id LIMIT 1)) AS model_id
        FROM {newest("silver_updates")})
    SELECT {KEY}, silver_processed_time, {SCORES} FROM {score_rows("assigned")}"""

STREAM_GOLD_ACCURACY = f"""
    SELECT game_date, count(*) AS pitches, count(is_strike) AS taken_pitches,
           count(*) FILTER ({PREDICTION} = is_strike) AS agreed, {ACCURACY} AS accuracy,
           avg(strike_probability) FILTER (is_strike IS NOT NULL) AS avg_pred_prob
    FROM (SELECT *, {LABEL} AS is_strike FROM {score_with_alias("prod", newest("silver_updates"))}) GROUP BY game_date"""

GOLD_ACCURACY_REPORT = f"""
    SELECT count(*) AS taken_pitches, round({ACCURACY}, 3) AS accuracy,
           round(avg(strike_probability), 3) AS avg_pred_prob
    FROM {taken("gold_history")}"""

GOLD_ACCURACY_BY_SLICE = f"""
    SELECT model_version, slice_name, slice_value, count(*) AS taken_pitches,
           count(*) FILTER ({PREDICTION} > is_strike) AS false_strikes,
           count(*) FILTER ({PREDICTION} < is_strike) AS false_balls,
           {ACCURACY} AS accuracy, avg(is_strike) AS strike_rate, avg(strike_probability) AS avg_pred_prob
    FROM (SELECT *, unnest(['week', 'pitcher_team', 'tagged_pitch_type', 'all']) AS slice_name,
                 unnest([strftime(date_trunc('week', game_date), '%Y-%m-%d'), pitcher_team, tagged_pitch_type, 'all'])
                     AS slice_value
          FROM {taken("gold_history")})
    GROUP BY model_version, slice_name, slice_value"""

GOLD_METRICS_BY_MONTH = f"""
    WITH scores AS (SELECT *, date_trunc('month', game_date)::date AS game_month FROM {taken("gold_history")})
    SELECT s.model_version, s.game_month, count(*) AS taken_pitches, sum(is_strike)::bigint AS called_strikes, auc,
           {LOG_LOSS} AS log_loss, {BRIER} AS brier, {ACCURACY} AS accuracy
    FROM scores s JOIN {auc("scores", "model_version, game_month")} a
    ON s.model_version = a.model_version AND s.game_month IS NOT DISTINCT FROM a.game_month GROUP BY ALL"""

GOLD_CALIBRATION_BY_VERSION = f"""
    SELECT model_version, {decile("strike_probability")} AS bin, count(*) AS examples,
           sum(is_strike)::bigint AS called_strikes, avg(strike_probability) AS mean_predicted,
           avg(is_strike) AS observed_rate
    FROM {taken("gold_history")}
    JOIN {decile_edges(taken("gold_history"), "model_version", "strike_probability")} USING (model_version)
    GROUP BY ALL"""

OBSERVED_STRIKE_ZONE = f"""
    SELECT x::int AS side_no, y::int AS height_no, count(*) AS pitches, sum(is_strike)::bigint AS called_strikes,
           avg(is_strike) AS observed_rate, avg(strike_probability) AS mean_probability
    FROM (SELECT *, floor((plate_loc_side + 2) * 14.75 + 0.5) AS x, floor((plate_loc_height - 0.5) * 14.75 + 0.5) AS y
          FROM {taken("gold_history")})
    WHERE x BETWEEN 0 AND 59 AND y BETWEEN 0 AND 59 GROUP BY x, y"""

_DIFFERS = " OR ".join(
    f"s.{column} IS DISTINCT FROM g.{column}"
    for column in (*GOLD_IDENTIFIERS, *FEATURES)
)

SILVER_GOLD_RECONCILIATION = f"""
    WITH states AS (
        SELECT s.game_date, CASE WHEN count(g.scored_at) = 0 THEN 'unscored' WHEN bool_or({_DIFFERS}) THEN 'stale'
                                 ELSE 'up_to_date' END AS state
        FROM (SELECT *, row_number() OVER () AS id FROM {newest("silver_pitches")}) s
        LEFT JOIN gold_history g ON {same_key("s", "g")} GROUP BY s.id, s.game_date
        UNION ALL
        SELECT game_date, 'orphaned' FROM (SELECT {KEY} FROM gold_history EXCEPT SELECT {KEY} FROM silver_pitches))
    SELECT game_date, count(*) FILTER (state = 'up_to_date') AS up_to_date, count(*) FILTER (state = 'stale') AS stale,
           count(*) FILTER (state = 'unscored') AS unscored, count(*) FILTER (state = 'orphaned') AS orphaned
    FROM states GROUP BY game_date"""

CATCHER_EXTRA_STRIKES = f"""
    SELECT catcher_id, count(*) AS taken_pitches, sum(is_strike)::bigint AS called_strikes,
           sum(strike_probability) AS expected_strikes, called_strikes - expected_strikes AS extra_strikes,
           100 * extra_strikes / taken_pitches AS extra_per_100
    FROM {taken("gold_history")} g LEFT JOIN {newest("silver_pitches")} s ON {same_key("s", "g")} GROUP BY catcher_id"""

SURPRISING_CALLS = f"""
    SELECT {KEY},
           (row_number() OVER (PARTITION BY pitcher_id ORDER BY abs(is_strike - strike_probability) DESC,
                game_date NULLS FIRST, batter_id NULLS FIRST, inning NULLS FIRST, inning_half NULLS FIRST,
                pa_of_inning NULLS FIRST, pitch_of_pa NULLS FIRST, strike_probability))::int AS call_rank,
           is_strike AS actual_is_strike, strike_probability, abs(is_strike - strike_probability) AS surprise
    FROM {taken("gold_history")} WHERE {PREDICTION} != is_strike QUALIFY call_rank <= 5"""
