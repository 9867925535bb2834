"""Schema definitions for all tables."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in schema order."""


class Field(NamedTuple):
    """Mapping from a CSV header to its silver column name and type."""

    header: str
    column: str
    type: str


# The 56 tracking export fields stored in silver, in schema order.
PITCH_FIELDS = (
    Field("PitchNo", "pitch_no", "int"),
    Field("Date", "game_date", "date"),
    Field("PitcherId", "pitcher_id", "string"),
    Field("PitcherThrows", "pitcher_throws", "string"),
    Field("PitcherTeam", "pitcher_team", "string"),
    Field("BatterId", "batter_id", "string"),
    Field("BatterSide", "batter_side", "string"),
    Field("BatterTeam", "batter_team", "string"),
    Field("CatcherId", "catcher_id", "string"),
    Field("CatcherThrows", "catcher_throws", "string"),
    Field("Inning", "inning", "int"),
    Field("Top/Bottom", "inning_half", "string"),
    Field("PAofInning", "pa_of_inning", "int"),
    Field("PitchofPA", "pitch_of_pa", "int"),
    Field("Outs", "outs", "int"),
    Field("Balls", "balls", "int"),
    Field("Strikes", "strikes", "int"),
    Field("Count", "count", "string"),
    Field("TaggedPitchType", "tagged_pitch_type", "string"),
    Field("AutoPitchType", "auto_pitch_type", "string"),
    Field("PitchCall", "pitch_call", "string"),
    Field("KorBB", "kor_bb", "string"),
    Field("TaggedHitType", "tagged_hit_type", "string"),
    Field("AutoHitType", "auto_hit_type", "string"),
    Field("PlayResult", "play_result", "string"),
    Field("OutsOnPlay", "outs_on_play", "int"),
    Field("RunsScored", "runs_scored", "int"),
    Field("RelSpeed", "rel_speed", "double"),
    Field("VertRelAngle", "vert_rel_angle", "double"),
    Field("HorzRelAngle", "horz_rel_angle", "double"),
    Field("SpinRate", "spin_rate", "double"),
    Field("SpinAxis", "spin_axis", "double"),
    Field("Tilt", "tilt", "string"),
    Field("RelHeight", "rel_height", "double"),
    Field("RelSide", "rel_side", "double"),
    Field("Extension", "extension", "double"),
    Field("VertBreak", "vert_break", "double"),
    Field("InducedVertBreak", "induced_vert_break", "double"),
    Field("HorzBreak", "horz_break", "double"),
    Field("PlateLocHeight", "plate_loc_height", "double"),
    Field("PlateLocSide", "plate_loc_side", "double"),
    Field("ZoneSpeed", "zone_speed", "double"),
    Field("VertApprAngle", "vert_appr_angle", "double"),
    Field("HorzApprAngle", "horz_appr_angle", "double"),
    Field("ZoneTime", "zone_time", "double"),
    Field("EffectiveVelo", "effective_velo", "double"),
    Field("pfxx", "pfx_x", "double"),
    Field("pfxz", "pfx_z", "double"),
    Field("ExitSpeed", "exit_speed", "double"),
    Field("Angle", "launch_angle", "double"),
    Field("Direction", "direction", "double"),
    Field("HitSpinRate", "hit_spin_rate", "double"),
    Field("Distance", "distance", "double"),
    Field("LastTrackedDistance", "last_tracked_distance", "double"),
    Field("Bearing", "bearing", "double"),
    Field("HangTime", "hang_time", "double"),
)

# Composite key of a pitch. All key columns are nullable and are compared with null-safe equality.
PITCH_KEY = (
    "game_date",
    "pitcher_id",
    "batter_id",
    "inning",
    "inning_half",
    "pa_of_inning",
    "pitch_of_pa",
)

# Feature columns, in the order the model expects.
FEATURES = (
    "plate_loc_height",
    "plate_loc_side",
    "rel_speed",
    "zone_speed",
    "effective_velo",
    "rel_height",
    "rel_side",
    "extension",
    "vert_rel_angle",
    "horz_rel_angle",
    "spin_rate",
    "spin_axis",
    "vert_break",
    "induced_vert_break",
    "horz_break",
    "pfx_x",
    "pfx_z",
    "vert_appr_angle",
    "horz_appr_angle",
)

# The silver columns that identify and describe a pitch in gold.
GOLD_IDENTIFIERS = (
    "game_date",
    "pitcher_id",
    "pitcher_team",
    "batter_id",
    "batter_team",
    "inning",
    "inning_half",
    "pa_of_inning",
    "pitch_of_pa",
    "tagged_pitch_type",
    "pitch_call",
)

LANDING_NOTICES: Columns = {
    "file_path": "string",
    "arrived_at": "timestamp",
    "file_modification_time": "timestamp",
    "content": "string",
}

BRONZE: Columns = {
    "data": "variant",
    "file_path": "string",
    "file_name": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
    "file_batch_time": "timestamp",
    "last_update_time": "timestamp",
}

LINEAGE: Columns = {
    "file_name": "string",
    "file_path": "string",
    "file_modification_time": "timestamp",
    "file_batch_time": "timestamp",
    "last_update_time": "timestamp",
}

PITCH: Columns = {field.column: field.type for field in PITCH_FIELDS}

SILVER: Columns = {**PITCH, **LINEAGE, "silver_processed_time": "timestamp"}

SILVER_CHANGES: Columns = {**SILVER, "change_type": "string"}

QUARANTINE: Columns = {"data": "variant", "date_text": "string", **LINEAGE}

GOLD: Columns = {
    **{column: SILVER[column] for column in (*GOLD_IDENTIFIERS, *FEATURES)},
    "strike_probability": "double",
    "predicted_is_strike": "int",
    "actual_is_strike": "int",
    "model_version": "string",
    "scored_at": "timestamp",
}

# Silver columns not exposed in gold. Gold's data files store them to track which version of a pitch was scored.
SILVER_ONLY_COLUMNS: Columns = {
    column: sql_type for column, sql_type in SILVER.items() if column not in GOLD
}

DAILY_ACCURACY: Columns = {
    "game_date": "date",
    "pitches": "bigint",
    "taken_pitches": "bigint",
    "agreed": "bigint",
    "accuracy": "double",
    "avg_pred_prob": "double",
}

FILE_PATHS: Columns = {"file_path": "string"}

# Sender-provided corrections for invalid date strings, per file. `game_date` is null if the correct date is unknown.
DATE_CORRECTIONS: Columns = {
    "file_path": "string",
    "date_text": "string",
    "game_date": "date",
}

MODEL_VERSIONS: Columns = {
    "model_id": "bigint",
    "model_name": "string",
    "version": "int",
    "created_at": "timestamp",
    "base_margin": "double",
}

TREE_NODES: Columns = {
    "model_id": "bigint",
    "tree_no": "int",
    "node_no": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "missing_left": "boolean",
    "left_no": "int",
    "right_no": "int",
    "leaf_value": "double",
    "cover": "bigint",
}

ALIAS_CHANGES: Columns = {
    "change_id": "bigint",
    "model_id": "bigint",
    "alias_name": "string",
    "removed": "boolean",
    "changed_at": "timestamp",
}

BOOSTING_PARAMETERS: Columns = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "subsample": "double",
    "colsample_bytree": "double",
    "min_child_weight": "int",
    "gamma": "double",
    "reg_lambda": "double",
}

TUNING_TRIALS: Columns = {
    "trial_id": "bigint",
    "study_id": "bigint",
    "trial_no": "int",
    "started_at": "timestamp",
    **BOOSTING_PARAMETERS,
}

TRIAL_SCORES: Columns = {
    "trial_id": "bigint",
    "example_id": "bigint",
    "is_strike": "int",
    "strike_probability": "double",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for a reader or a CREATE TABLE statement."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def fields_for(columns: Iterable[str]) -> tuple[Field, ...]:
    """Return the field definitions for the given silver columns."""
    fields_by_column = {field.column: field for field in PITCH_FIELDS}
    return tuple(fields_by_column[column] for column in columns)
