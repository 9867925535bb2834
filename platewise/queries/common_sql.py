"""Shared SQL fragments for the DuckDB reference queries.

The reference queries define the expected results and favour clarity over scalability. They share only column lists
with the Spark code, so they provide an independent check of its output.
"""

from collections.abc import Iterable

from platewise.schema import (
    FEATURES,
    GOLD_IDENTIFIERS,
    LINEAGE,
    PITCH_FIELDS,
    PITCH_KEY,
    SILVER,
)


def names(columns: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated list."""
    return ", ".join(f'"{column}"' for column in columns)


def texts(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


KEY = names(PITCH_KEY)
LABEL = "CASE WHEN pitch_call = 'StrikeCalled' THEN 1 WHEN pitch_call IN ('BallCalled', 'BallinDirt') THEN 0 END"
PREDICTION = "(strike_probability >= 0.5)::int"
SCORES = f"strike_probability, {PREDICTION} AS predicted_is_strike, {LABEL} AS actual_is_strike, model_version"
GOLD_COLUMNS = f"{names((*GOLD_IDENTIFIERS, *FEATURES))}, {SCORES}"
IN_ZONE = (
    "(plate_loc_side BETWEEN -0.71 AND 0.71 AND plate_loc_height BETWEEN 1.5 AND 3.5)"
)
CLIPPED = "least(greatest(strike_probability, 1e-15), 1 - 1e-15)"
LOG_LOSS = (
    f"avg(CASE is_strike WHEN 1 THEN -ln({CLIPPED}) WHEN 0 THEN -ln(1 - {CLIPPED}) END)"
)
BRIER = "avg((strike_probability - is_strike) ** 2)"
ACCURACY = f"avg(({PREDICTION} = is_strike)::int)"
ALL_SILVER_VERSIONS = "(FROM silver_pitches UNION ALL FROM silver_updates)"
FEATURE_NAMES = f"(SELECT unnest({texts(FEATURES)}) AS feature)"

CURRENT_ALIASES = """(
    SELECT model_name, alias_name, model_id, version FROM alias_changes JOIN model_versions USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, alias_name ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT removed)"""

STRIKE_ALIASES = f"(FROM {CURRENT_ALIASES} WHERE model_name = 'strike_predictor')"

_NODES = "(SELECT *, row_number() OVER (ORDER BY model_id, tree_no, node_no) AS id FROM tree_nodes)"

_ROOTS = f"(SELECT model_id, list(id ORDER BY id) AS roots FROM {_NODES} WHERE node_no = 0 GROUP BY model_id)"

# All trees in one row, as lists indexed by node id. `levels` spans the maximum tree depth. Leaves point to themselves.
_FOREST = f"""(
    WITH RECURSIVE node AS MATERIALIZED (
        SELECT n.*, IF(n.is_leaf, n.id, l.id) AS left_id, IF(n.is_leaf, n.id, r.id) AS right_id
        FROM {_NODES} n
        LEFT JOIN {_NODES} l ON (l.model_id, l.tree_no, l.node_no) = (n.model_id, n.tree_no, n.left_no)
        LEFT JOIN {_NODES} r ON (r.model_id, r.tree_no, r.node_no) = (n.model_id, n.tree_no, n.right_no)),
    descent AS (
        SELECT id, 0 AS level FROM node WHERE node_no = 0
        UNION ALL SELECT unnest([left_id, right_id]), level + 1 FROM descent JOIN node USING (id) WHERE NOT is_leaf)
    SELECT list(list_position({texts(FEATURES)}, feature) ORDER BY id) AS feature_at,
           list(threshold ORDER BY id) AS threshold_at, list(missing_left ORDER BY id) AS missing_left_at,
           list(left_id ORDER BY id) AS left_at, list(right_id ORDER BY id) AS right_at,
           list(leaf_value ORDER BY id) AS leaf_value_at, range(max(level)) AS levels
    FROM node JOIN descent USING (id))"""


def same_key(left: str, right: str) -> str:
    """Build a null-safe join condition on the pitch key."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}" for column in PITCH_KEY
    )


def taken(relation: str) -> str:
    """Filter to taken pitches and add the is_strike label."""
    return f"(SELECT *, {LABEL} AS is_strike FROM {relation} WHERE {LABEL} IS NOT NULL)"


def unpivot_features(relation: str) -> str:
    """Unpivot the feature columns into one row per pitch and feature."""
    return f"(SELECT *, unnest({texts(FEATURES)}) AS feature, unnest([{names(FEATURES)}]) AS feature_value FROM {relation})"


def newest(relation: str, key: str = KEY, processed: bool = True) -> str:
    """Select the latest row per key; `processed` indicates whether the relation has a silver_processed_time column."""
    recency_columns = [
        "silver_processed_time",
        "file_batch_time",
        "file_modification_time",
        "file_path",
    ]
    sort_columns = [
        *recency_columns[0 if processed else 1 :],
        *(column for column in SILVER if column not in recency_columns),
    ]
    order_by = ", ".join(f'"{column}" DESC NULLS LAST' for column in sort_columns)
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def payload_value(header: str) -> str:
    """Extract a field from the JSON payload as a string."""
    return f"""json_extract_string(data, '$."{header}"')"""


def parsed(string_expr: str, sql_type: str) -> str:
    """Cast a string expression to `sql_type`, yielding null for invalid values."""
    if sql_type == "string":
        return string_expr
    pattern, cast_expr = {
        "int": (r" *[-+]?\d+ *", f"try_cast(trim({string_expr}) AS int)"),
        "double": (
            r"(?i) *([-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf|infinity)|nan) *",
            f"try_cast(trim({string_expr}) AS double)",
        ),
        "date": (
            r"\d\d?/\d\d?/\d{4}",
            f"IF({string_expr} LIKE '%/0000', NULL, try_strptime({string_expr}, '%m/%d/%Y')::date)",
        ),
    }[sql_type]
    return (
        f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN {cast_expr} END"
    )


def cast_records(relation: str) -> str:
    """Project raw records to typed pitch columns, lineage columns and a date_rejected flag."""
    columns = ", ".join(
        f'{parsed(payload_value(field.header), field.type)} AS "{field.column}"'
        for field in PITCH_FIELDS
    )
    date_rejected = f"{payload_value('Date')} IS NOT NULL AND game_date IS NULL"
    return f"(SELECT {columns}, {names(LINEAGE)}, {date_rejected} AS date_rejected FROM {relation})"


def deduplicate_records(relation: str) -> str:
    """Select the latest record per pitch key, excluding records with an invalid date."""
    return newest(
        f"(FROM {cast_records(relation)} WHERE NOT date_rejected)", processed=False
    )


def score_rows(relation: str) -> str:
    """Rows that have a model_id, with that model's margin, strike_probability and model_version."""
    feature_value = "readings[feature_at[place]]"
    goes_left = f"IF(coalesce(isnan({feature_value}), true), missing_left_at[place], {feature_value} <= threshold_at[place])"
    leaf_id = f"list_reduce(levels, lambda place, level: IF({goes_left}, left_at[place], right_at[place]), root)"
    return f"""(
    SELECT pitch.*, base_margin + list_sum([leaf_value_at[{leaf_id}] FOR root IN roots]) AS margin,
           1 / (1 + exp(-margin)) AS strike_probability, model_versions.version::varchar AS model_version
    FROM (SELECT *, [{names(FEATURES)}] AS readings FROM {relation}) pitch
    JOIN model_versions USING (model_id) JOIN {_ROOTS} USING (model_id), {_FOREST})"""


def model_id(alias: str) -> str:
    """Resolve a strike model alias to its model id, or null if the alias is not set."""
    return f"(SELECT model_id FROM {STRIKE_ALIASES} WHERE alias_name = '{alias}')"


def score_with_alias(alias: str, relation: str) -> str:
    """Score rows with the strike model that `alias` points to."""
    return score_rows(f"(SELECT *, {model_id(alias)} AS model_id FROM {relation})")


def auc(scores: str, group_by: str) -> str:
    """Compute the AUC per group from the rank sum of the positive class, using mid-ranks for ties."""
    return f"""(
    SELECT {group_by}, (sum(mid_rank * is_strike) - sum(is_strike) * (sum(is_strike) + 1) / 2)
                    / nullif(sum(is_strike) * sum(1 - is_strike), 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY strike_probability)
                    + (count(*) OVER (PARTITION BY {group_by}, strike_probability) - 1) / 2 AS mid_rank FROM {scores})
    GROUP BY {group_by})"""


def decile_edges(relation: str, group_by: str, column: str) -> str:
    """Compute the nine interior decile edges per group, ignoring nulls and NaNs."""
    return f"""(
    SELECT {group_by}, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT {group_by}, list({column} ORDER BY {column}) AS sorted
          FROM {relation} WHERE NOT isnan({column}) GROUP BY ALL))"""


def decile(column: str) -> str:
    """Compute the decile bin as the number of edges below the value, or -1 for null or NaN."""
    return f"IF({column} IS NULL OR isnan({column}), -1, coalesce(len([e FOR e IN edges IF e < {column}]), 0))::int"


def feature_medians(relation: str, group_by: str) -> str:
    """Compute n_values and median_value per group; `group_by` must include the feature column."""
    return f"""(
    SELECT {group_by}, coalesce(len(sorted), 0) AS n_values,
           IF(n_values % 2 = 1, sorted[n_values // 2 + 1], (sorted[n_values // 2] + sorted[n_values // 2 + 1]) / 2)
               AS median_value
    FROM (SELECT {group_by}, list(feature_value ORDER BY feature_value) FILTER (NOT isnan(feature_value)) AS sorted
          FROM {unpivot_features(relation)} GROUP BY ALL))"""
