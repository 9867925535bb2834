"""Column expressions for umpire call labels, model predictions and loss functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName, as_column, clamp, lookup

BALL, STRIKE = LABELS = (0, 1)

# Labels for the pitch calls that an umpire decides. Every other call is a swing or involves no ball/strike decision.
CALL_LABELS = {"StrikeCalled": STRIKE, "BallCalled": BALL, "BallinDirt": BALL}

STRIKE_THRESHOLD = 0.5

# Clip probabilities this far from 0 and 1 to keep log loss finite.
LOG_LOSS_CLIP = 1e-15


def is_taken(call: ColumnOrName = "pitch_call") -> Column:
    """Check whether the batter took the pitch and the umpire called it. Matching is exact and case-sensitive."""
    return as_column(call).isin(*CALL_LABELS)


def actual_label(call: ColumnOrName = "pitch_call") -> Column:
    """Return 1 for a called strike, 0 for a called ball and null otherwise."""
    return lookup(call, CALL_LABELS)


def count_called(label: int) -> Column:
    """Return an aggregate expression that counts rows where `is_strike` equals `label`."""
    return F.count_if(F.col("is_strike") == label)


def threshold_predict(
    probability: ColumnOrName = "strike_probability",
    threshold: float = STRIKE_THRESHOLD,
) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (as_column(probability) >= threshold).cast("int")


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(F.negative(margin)))


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds, the inverse of `sigmoid`."""
    return F.ln(probability / (1 - probability))


def is_valid_probability(probability: ColumnOrName = "strike_probability") -> Column:
    """Check whether a stored score is in [0, 1]; false for null and NaN."""
    return F.isnotnull(probability) & as_column(probability).between(0.0, 1.0)


def log_loss(
    label: ColumnOrName = "is_strike", probability: ColumnOrName = "strike_probability"
) -> Column:
    """Compute the per-row log loss."""
    clipped = clamp(probability, LOG_LOSS_CLIP, 1 - LOG_LOSS_CLIP)
    return -F.ln(F.when(as_column(label) == STRIKE, clipped).otherwise(1 - clipped))


def squared_error(
    label: ColumnOrName = "is_strike", probability: ColumnOrName = "strike_probability"
) -> Column:
    """Compute the per-row squared error, whose mean is the Brier score."""
    error = as_column(probability) - as_column(label)
    return error * error


def agrees(
    label: ColumnOrName = "is_strike", probability: ColumnOrName = "strike_probability"
) -> Column:
    """Return 1 if the model's prediction matches the umpire's call, else 0."""
    return (threshold_predict(probability) == as_column(label)).cast("int")
