"""Load the training and evaluation artifacts of a model version by its alias."""

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame

from platewise.errors import ModelNotFoundError
from platewise.models.boosting import BoostParams
from platewise.plans.tuning import Metrics
from platewise.sources.experiments import REFIT_TRIAL_NO
from platewise.sources.registry import STRIKE_MODEL, ModelRegistry, ModelVersion

DIAGNOSTIC_TABLES = ("calibration", "attributions", "importance", "zone_surface")


@dataclass(frozen=True)
class ModelEvaluation:
    """A model version's run ID, hyperparameters, test metrics, test set and diagnostics.

    `diagnostics` holds the `DIAGNOSTIC_TABLES` that the run wrote: all of them, unless diagnostics were disabled.
    """

    version: ModelVersion
    run_id: str
    params: BoostParams
    n_rows: int
    test_rows: int
    test_metrics: Metrics
    test_examples: DataFrame = field(repr=False)
    diagnostics: dict[str, DataFrame] = field(repr=False)


def load_model_evaluation(
    registry: ModelRegistry, alias: str, model_name: str = STRIKE_MODEL
) -> ModelEvaluation:
    """Load the stored evaluation of the version that `alias` points to.

    This is read-only, and later runs or promotions never change a version's evaluation.
    """
    version = registry.resolve(alias, model_name)
    if (run := registry.origin(version)) is None:
        raise ModelNotFoundError(
            f"Version {version.version} of {model_name!r} was not registered by a training run."
        )
    refit_row = run.read_trial("trials", REFIT_TRIAL_NO).first()
    return ModelEvaluation(
        version=version,
        run_id=run.run_id,
        params=BoostParams(
            *(refit_row[parameter.name] for parameter in fields(BoostParams))
        ),
        n_rows=refit_row.train_rows + refit_row.test_rows,
        test_rows=refit_row.test_rows,
        test_metrics=Metrics(
            *(refit_row[column] for column in Metrics.columns("test"))
        ),
        test_examples=run.read_trial("test_examples", REFIT_TRIAL_NO),
        diagnostics={
            table: run.read_trial(table, REFIT_TRIAL_NO)
            for table in DIAGNOSTIC_TABLES
            if run.has(table, REFIT_TRIAL_NO)
        },
    )
