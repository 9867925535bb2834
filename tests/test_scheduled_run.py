"""End-to-end tests for the stages of the scheduled job, using a synthetic landing file."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from platewise.errors import DataQualityError
from platewise.plans.scheduled_run import run_all_stages
from platewise.sources import files
from tests.builders import register_constant_model, values


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "game.csv").write_text(
        "Date,PitchofPA\n3/1/2025,1\n3/1/2025,2\nTBD,3\n"
    )
    return str(tmp_path)


def test_failed_stage_skips_downstream_stages_and_next_run_resumes(lake, landing):
    register_constant_model(lake, 1.0)
    alias_changes = values(lake.registry.table("alias_changes"))
    with pytest.raises(DataQualityError):
        run_all_stages(lake, landing, strict=True)
    assert [
        layer.read().count() for layer in (lake.bronze, lake.silver, lake.gold)
    ] == [3, 0, 0]

    report = run_all_stages(lake, landing)
    assert (
        report.bronze.bronze_rows,
        report.silver.rejected,
        report.gold.gold_rows,
    ) == (3, 1, 2)
    gold_rows = values(lake.gold.read())

    assert run_all_stages(lake, landing).training is None
    assert (values(lake.gold.read()), values(lake.registry.table("alias_changes"))) == (
        gold_rows,
        alias_changes,
    )


def test_unreadable_registry_does_not_trigger_training(spark, lake, landing):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_all_stages(replace(lake, registry_folder=f"{lake.root}/unmounted"), landing)
    assert not {"experiments", "unmounted", lake.gold_table} & set(
        files.list_names(spark, lake.root)
    )
