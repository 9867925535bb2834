"""Tests for CLI commands across the deployment lifecycle, using synthetic game files."""

import json
import uuid

import pytest

from platewise.cli import main
from platewise.queries.catalog import all_queries
from platewise.schema import DATE_CORRECTIONS
from tests.builders import values, write_parquet

QUICK_SEARCH = ("--trials", "2", "--trees", "1", "2", "--diagnostics", "none")


def game(game_date: str, num_pitches: int) -> str:
    records = (
        f"{game_date},{n},{n % 5},{'StrikeCalled' if n % 5 == 2 else 'BallCalled'}\n"
        for n in range(num_pitches)
    )
    return "Date,PitchofPA,PlateLocHeight,PitchCall\n" + "".join(records)


def test_deployment_lifecycle_end_to_end(spark, tmp_path, capsys):
    namespace = f"season_{uuid.uuid4().hex}"
    deployment_args = (
        "--root",
        str(tmp_path),
        "--namespace",
        namespace,
        "--gold-table",
        "scores",
    )

    def run(command, *options):
        assert main([command, *deployment_args, *options]) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    def count_by_model_version():
        return dict(
            values(spark.table(f"{namespace}.scores").groupBy("model_version").count())
        )

    assert run("setup")["landing_folder"] == f"{tmp_path}/landing"
    assert run("check-model") == {"model_exists": False}
    assert main(["score", *deployment_args]) == main(["promote", *deployment_args]) == 1
    assert "no challenger" in capsys.readouterr().err

    (tmp_path / "landing" / "first.csv").write_text(game("3/1/2025", 100))
    initial_report = run("run", *QUICK_SEARCH)
    assert (
        initial_report["training"]["alias_name"],
        initial_report["gold"]["gold_rows"],
    ) == ("prod", 100)
    assert run("train", *QUICK_SEARCH)["model_version"] == 2
    assert run("evidence")["version"]["version"] == 2
    assert run("run")["training"] is None
    assert run("promote") == {"challenger": 2, "prod": 2}

    (tmp_path / "landing" / "second.csv").write_text(game("3/2/2025", 30))
    (tmp_path / "landing" / "first_corrected.csv").write_text(game("3/1/2025", 10))
    assert run("ingest", "--preview")["bronze_rows"] == 140
    assert run("transform", "--preview", "--strict")["keys_updated"] == 10
    assert run("score", "--preview")["gold_table"] == f"{namespace}.scores"
    assert count_by_model_version() == {"1": 90, "2": 40}

    assert main(["monitor", *deployment_args]) == 0
    assert "2025-03-02" in capsys.readouterr().out
    assert run("promote", "--version", "1")["prod"] == 1
    run("rescore")
    assert count_by_model_version() == {"1": 130}

    bad_file_paths = (
        f"file:{tmp_path}/landing/{name}.csv" for name in ("second", "first_corrected")
    )
    assert run("withdraw", *bad_file_paths) == {"restored": 10, "deleted": 30}
    assert count_by_model_version() == {"1": 100}
    write_parquet(spark, tmp_path / "replies.parquet", [], DATE_CORRECTIONS)
    assert run("release", str(tmp_path / "replies.parquet")) == {
        "released": 0,
        "remaining": 0,
    }


def test_query_writes_result_to_parquet(spark, small_snapshot, tmp_path):
    assert (
        main(
            [
                "query",
                "layer_counts",
                small_snapshot,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "counts")), "layer") == [
        ("bronze",),
        ("gold",),
        ("silver",),
    ]


def test_query_accepts_tuning_options(spark, small_snapshot, tmp_path):
    output_path = str(tmp_path / "trials")
    tuning_args = ("--trials", "3", "--trees", "1", "1")
    assert (
        main(
            [
                "query",
                "tune_strike_classifier",
                small_snapshot,
                *tuning_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "trial_no", "n_estimators") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_lists_every_query_with_its_docstring(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_rejects_malformed_conf_option(capsys):
    with pytest.raises(SystemExit):
        main(["score", "--root", "anywhere", "--conf", "no-value"])
    assert "NAME=VALUE" in capsys.readouterr().err
