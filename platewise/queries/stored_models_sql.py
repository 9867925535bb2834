"""DuckDB SQL definitions of the expected results for the registered model queries."""

from platewise.queries.common_sql import (
    ACCURACY,
    BRIER,
    CURRENT_ALIASES,
    IN_ZONE,
    KEY,
    LABEL,
    LOG_LOSS,
    STRIKE_ALIASES,
    auc,
    unpivot_features,
    decile,
    decile_edges,
    feature_medians,
    model_id,
    newest,
    score_rows,
    score_with_alias,
    taken,
)
from platewise.schema import FEATURES

_TAKEN = taken("silver_pitches")

CHECK_PROD_MODEL = f"""
    WITH named AS {CURRENT_ALIASES}
    SELECT model_name, p.version IS NOT NULL AS model_exists, p.version AS prod_version,
           c.version AS challenger_version, latest_version
    FROM (SELECT model_name, max(version) AS latest_version FROM model_versions GROUP BY model_name)
    LEFT JOIN (FROM named WHERE alias_name = 'prod') p USING (model_name)
    LEFT JOIN (FROM named WHERE alias_name = 'challenger') c USING (model_name)"""

_PER_ALIAS = f"""(
    FROM (SELECT *, unnest((SELECT list(alias_name) FROM {STRIKE_ALIASES})) AS alias_name FROM silver_pitches)
    JOIN {STRIKE_ALIASES} USING (alias_name))"""

SCORE_BY_ALIAS = f"SELECT {KEY}, alias_name, model_version, margin, strike_probability FROM {score_rows(_PER_ALIAS)}"

CHALLENGER_REVIEW = f"""
    WITH rivals AS (FROM {STRIKE_ALIASES} WHERE alias_name IN ('prod', 'challenger')),
    scores AS MATERIALIZED {score_rows(taken(f"(FROM {_PER_ALIAS} SEMI JOIN rivals USING (alias_name))"))}
    SELECT alias_name, rivals.version::varchar AS model_version, count(is_strike) AS taken_pitches, auc,
           {LOG_LOSS} AS log_loss, {BRIER} AS brier, {ACCURACY} AS accuracy
    FROM rivals LEFT JOIN scores USING (alias_name) LEFT JOIN {auc("scores", "alias_name")} USING (alias_name)
    GROUP BY alias_name, rivals.version, auc"""

PROMOTION_IMPACT = f"""
    WITH latest AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {newest("silver_pitches")})
    SELECT (p >= 0.5)::int AS prod_is_strike, (c >= 0.5)::int AS challenger_is_strike, {LABEL} AS actual_is_strike,
           count(*) AS pitches, avg(abs(c - p)) AS mean_abs_change, max(abs(c - p)) AS max_abs_change
    FROM (SELECT id, pitch_call, strike_probability AS p FROM {score_with_alias("prod", "latest")})
    JOIN (SELECT id, strike_probability AS c FROM {score_with_alias("challenger", "latest")}) USING (id) GROUP BY ALL"""

# Decompose the prod model into root-to-leaf paths. Each feature on a path is a Shapley player with its own bit.
# For each taken pitch and leaf, `passes` holds a bitmask of the features whose split conditions are all satisfied.
_LEAF_PATH_CTES = f"""
    WITH RECURSIVE
    model AS (FROM model_versions WHERE model_id = {model_id("prod")}),
    node AS MATERIALIZED (FROM tree_nodes SEMI JOIN model USING (model_id)),
    edge AS MATERIALIZED (
        SELECT p.*, c.cover / p.cover AS share
        FROM (SELECT *, unnest([left_no, right_no]) AS child_no, unnest([true, false]) AS is_left
              FROM node WHERE NOT is_leaf) p
        JOIN node c ON c.tree_no = p.tree_no AND c.node_no = p.child_no),
    leaf AS MATERIALIZED (SELECT *, row_number() OVER () AS leaf_id FROM node WHERE is_leaf),
    ancestor AS (
        SELECT leaf_id, tree_no, node_no AS child_no FROM leaf
        UNION ALL SELECT leaf_id, tree_no, node_no FROM ancestor JOIN edge USING (tree_no, child_no)),
    player AS MATERIALIZED (
        SELECT leaf_id, feature, product(share) AS share, max(threshold) FILTER (NOT is_left) AS above,
               min(threshold) FILTER (is_left) AS up_to, bool_and(is_left = missing_left) AS takes_missing,
               1 << (row_number() OVER (PARTITION BY leaf_id) - 1)::int AS flag,
               (count(*) OVER (PARTITION BY leaf_id))::int AS players
        FROM ancestor JOIN edge USING (tree_no, child_no) GROUP BY leaf_id, feature),
    pitch AS MATERIALIZED (SELECT *, row_number() OVER () AS pitch_id FROM {_TAKEN} WHERE EXISTS (FROM model)),
    reading AS {unpivot_features("pitch")},
    passes AS (
        SELECT pitch_id, leaf_id, players,
               bit_or(flag * IF(feature_value IS NULL OR isnan(feature_value), takes_missing,
                                coalesce(feature_value > above, true) AND coalesce(feature_value <= up_to, true))::int)
                   AS passed
        FROM reading JOIN player USING (feature) GROUP BY ALL)"""

BOOSTING_CURVE = f"""{_LEAF_PATH_CTES},
    step AS (
        SELECT pitch_id, 0 AS trees, (SELECT base_margin FROM model) AS added FROM pitch
        UNION ALL
        SELECT pitch_id, tree_no + 1, leaf_value FROM passes JOIN leaf USING (leaf_id) WHERE passed = (1 << players) - 1
        UNION ALL
        SELECT pitch_id, tree_no + 1, leaf_value
        FROM (SELECT pitch_id, unnest((SELECT list(leaf_id) FROM leaf WHERE node_no = 0)) AS leaf_id FROM pitch)
        JOIN leaf USING (leaf_id))
    SELECT trees, {LOG_LOSS} AS log_loss, {ACCURACY} AS accuracy
    FROM (SELECT *, 1 / (1 + exp(-sum(added) OVER (PARTITION BY pitch_id ORDER BY trees))) AS strike_probability
          FROM step)
    JOIN pitch USING (pitch_id) GROUP BY trees"""

PITCH_ATTRIBUTIONS = f"""{_LEAF_PATH_CTES},
    coalition AS MATERIALIZED (SELECT *, unnest(range(1 << players))::int AS members FROM player),
    worth AS (
        SELECT leaf_id, members, product(IF(members & flag = 0, share, 1)) AS outside FROM coalition GROUP BY ALL),
    credit AS (
        SELECT leaf_id, c.feature, c.members AS passed,
               sum(leaf_value * (sign(c.members & flag) - share) * outside / share
                   * gamma(bit_count(w.members) + 1) * gamma(players - bit_count(w.members)) / gamma(players + 1))
                   AS credit
        FROM coalition c JOIN worth w USING (leaf_id) JOIN leaf USING (leaf_id)
        WHERE w.members & flag = 0 AND w.members & c.members = w.members GROUP BY ALL),
    shap AS (
        SELECT pitch_id, feature, sum(credit) AS total FROM passes JOIN credit USING (leaf_id, passed) GROUP BY ALL)
    SELECT {KEY}, feature, feature_value, coalesce(total, 0) AS shap_value,
           (SELECT base_margin FROM model)
           + (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
              FROM leaf JOIN node root USING (tree_no) WHERE root.node_no = 0) AS base_value
    FROM reading LEFT JOIN shap USING (pitch_id, feature)"""

IMPORTANCE_RANKING = f"""
    SELECT feature, avg(abs(shap_value)) AS mean_abs_shap,
           (row_number() OVER (ORDER BY avg(abs(shap_value)) DESC, feature))::int AS importance_rank
    FROM ({PITCH_ATTRIBUTIONS}) GROUP BY feature"""

ATTRIBUTION_BY_FEATURE_VALUE = f"""
    SELECT feature, {decile("feature_value")} AS value_bin, count(*) AS pitches, avg(shap_value) AS mean_shap,
           min(shap_value) AS min_shap, max(shap_value) AS max_shap
    FROM ({PITCH_ATTRIBUTIONS})
    LEFT JOIN {decile_edges(unpivot_features(_TAKEN), "feature", "feature_value")} USING (feature) GROUP BY ALL"""


def _zone_grid_sql(group_expr: str) -> str:
    """Build SQL for a plate location grid per `group_expr` value (aliased as grp), using taken-pitch medians."""
    median_columns = ", ".join(
        f"max(median_value) FILTER (feature = '{name}') AS {name}"
        for name in FEATURES[2:]
    )
    medians_sql = feature_medians(
        f"(SELECT *, {group_expr} AS grp FROM {_TAKEN})", "grp, feature"
    )
    return f"""(
    SELECT *, point // 60 AS side_no, point % 60 AS height_no, -2 + 4 * side_no::double / 59 AS plate_loc_side,
           0.5 + 4 * height_no::double / 59 AS plate_loc_height
    FROM (SELECT *, unnest(range(3600))::int AS point
          FROM (SELECT max(grp) AS grp, {median_columns} FROM {medians_sql} GROUP BY {"()" if group_expr == "NULL" else "grp"})))"""


ZONE_SURFACE = f"""
    SELECT side_no, height_no, plate_loc_side, plate_loc_height, strike_probability, {IN_ZONE} AS in_nominal_zone
    FROM {score_with_alias("prod", _zone_grid_sql("NULL"))}"""

CHALLENGER_ZONE_SHIFT = f"""
    SELECT p.* EXCLUDE (strike_probability), p.strike_probability AS prod_probability,
           c.strike_probability AS challenger_probability,
           (challenger_probability >= 0.5)::int - (prod_probability >= 0.5)::int AS call_change
    FROM ({ZONE_SURFACE}) p JOIN {score_with_alias("challenger", _zone_grid_sql("NULL"))} c USING (side_no, height_no)"""

ZONE_SIZE_BY_PITCH_TYPE = f"""
    WITH points AS (
        SELECT *, unnest((SELECT list(model_id) FROM model_versions WHERE model_name = 'strike_predictor')) AS model_id
        FROM {_zone_grid_sql("tagged_pitch_type")})
    SELECT model_version, tagged_pitch_type, taken_pitches,
           count(*) FILTER (strike_probability >= 0.5) AS strike_points,
           count(*) FILTER (strike_probability >= 0.5 AND {IN_ZONE}) AS strike_points_in_zone,
           avg(strike_probability) AS mean_probability
    FROM {score_rows("points")} JOIN (SELECT tagged_pitch_type, count(*) AS taken_pitches FROM {_TAKEN} GROUP BY ALL)
    ON grp IS NOT DISTINCT FROM tagged_pitch_type GROUP BY ALL"""

NOMINAL_ZONE_AGREEMENT = f"""
    WITH located AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM {_TAKEN}
        WHERE NOT isnan(plate_loc_side) AND NOT isnan(plate_loc_height))
    SELECT balls, strikes, count(*) AS taken_pitches,
           count(*) FILTER (is_strike = 1 AND NOT {IN_ZONE}) AS strikes_outside,
           count(*) FILTER (is_strike = 0 AND {IN_ZONE}) AS balls_inside,
           1 - (strikes_outside + balls_inside) / taken_pitches AS zone_accuracy, {ACCURACY} AS model_accuracy
    FROM located LEFT JOIN (SELECT id, strike_probability FROM {score_with_alias("prod", "located")}) USING (id)
    GROUP BY balls, strikes"""
