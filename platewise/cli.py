"""Command-line interface for running jobs from a scheduler or terminal. Each job prints its result as one JSON line."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from platewise.errors import ModelNotFoundError, PlatewiseError
from platewise.models.boosting import BoostParams
from platewise.operators.gold_reports import umpire_agreement
from platewise.operators.projection import bronze_preview
from platewise.plans.evidence import load_model_evaluation
from platewise.plans.repairs import release_quarantine, withdraw_deliveries
from platewise.plans.scheduled_run import has_prod_model, run_all_stages
from platewise.plans.training import FULL_SEARCH, train_and_publish
from platewise.plans.tuning import Search
from platewise.queries.catalog import all_queries
from platewise.schema import FILE_PATHS
from platewise.session import build_session, create_literal_df
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import CHALLENGER, PROD
from platewise.sources.tables import PARTITION_GRAINS
from platewise.streaming.bronze import ingest_to_bronze
from platewise.streaming.gold import rescore_all, score_to_gold
from platewise.streaming.monitors import track_arrival_lag
from platewise.streaming.silver import transform_to_silver

Options = argparse.Namespace


def _create_session(options: Options) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _create_lakehouse(options: Options) -> Lakehouse:
    settings = {
        field.name: getattr(options, field.name)
        for field in fields(Lakehouse)
        if field.name != "spark"
    }
    return Lakehouse(_create_session(options), **settings)


def _get_landing_path(options: Options) -> str:
    return options.landing or f"{options.root}/landing"


def _build_search_config(options: Options) -> Search:
    return Search(
        options.trials,
        options.parallel_trials,
        options.seed,
        n_estimators=tuple(options.trees),
    )


def _setup(options: Options) -> object:
    """Create the namespace, the empty tables, the model registry and the landing folder."""
    return {
        "tables": _create_lakehouse(options).set_up(_get_landing_path(options)),
        "landing_folder": _get_landing_path(options),
    }


def _run(options: Options) -> object:
    """Ingest, transform and score; train the first model if there is no prod model yet."""
    return run_all_stages(
        _create_lakehouse(options),
        _get_landing_path(options),
        search=_build_search_config(options),
        diagnostics=options.diagnostics,
        strict=options.strict,
    )


def _ingest(options: Options) -> object:
    """Append the records of every new CSV file in the landing folder to bronze."""
    lake = _create_lakehouse(options)
    report = ingest_to_bronze(lake, _get_landing_path(options))
    if options.preview:
        bronze_preview(lake.bronze.read()).show()
    return report


def _transform(options: Options) -> object:
    """Parse new bronze records into typed columns and merge them into silver."""
    report = transform_to_silver(_create_lakehouse(options), strict=options.strict)
    if options.preview:
        report.preview.show()
    return report


def _release(options: Options) -> object:
    """Apply the senders' date corrections to quarantined records and merge the corrected records into silver."""
    lake = _create_lakehouse(options)
    return release_quarantine(lake, lake.spark.read.parquet(options.corrections))


def _withdraw(options: Options) -> object:
    """Roll back faulty files from silver and gold, restoring the records they overwrote."""
    lake = _create_lakehouse(options)
    return withdraw_deliveries(
        lake, create_literal_df(lake.spark, zip(options.paths), FILE_PATHS)
    )


def _check_model(options: Options) -> object:
    """Check whether a prod model exists."""
    return {"model_exists": has_prod_model(_create_lakehouse(options))}


def _train(options: Options) -> object:
    """Tune, refit and evaluate a classifier on silver, and register it under an alias."""
    return train_and_publish(
        _create_lakehouse(options),
        _build_search_config(options),
        options.alias,
        diagnostics=options.diagnostics,
    )


def _evidence(options: Options) -> object:
    """Report the run, parameters and test metrics of the aliased model version, and show its diagnostics."""
    lake = _create_lakehouse(options)
    evaluation = load_model_evaluation(lake.registry, options.alias, lake.model_name)
    for diagnostic_df in evaluation.diagnostics.values():
        diagnostic_df.show()
    return evaluation


def _promote(options: Options) -> object:
    """Promote the challenger to prod, or point the prod alias at a given version."""
    lake = _create_lakehouse(options)
    if options.version is not None:
        lake.registry.set_alias(PROD, options.version, lake.model_name)
    elif lake.registry.promote_challenger(lake.model_name) is None:
        raise ModelNotFoundError(f"{lake.model_name!r} has no challenger to promote.")
    return {
        alias: entry.version
        for alias, entry in lake.registry.aliases(lake.model_name).items()
    }


def _score(options: Options) -> object:
    """Score the new and corrected silver pitches into gold with the prod model."""
    lake = _create_lakehouse(options)
    report = score_to_gold(lake)
    if options.preview:
        umpire_agreement(lake.gold.read()).show()
    return report


def _rescore(options: Options) -> object:
    """Rescore all of silver with the prod model and overwrite gold."""
    return rescore_all(_create_lakehouse(options))


def _monitor(options: Options) -> None:
    """Update the arrival lag report, then show the latest arrival lag and daily accuracy rows."""
    lake = _create_lakehouse(options)
    track_arrival_lag(lake).orderBy("file_batch_time", ascending=False).show()
    lake.daily_accuracy.read().orderBy("game_date", ascending=False).show()


def _queries(_: Options) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _query(options: Options) -> None:
    """Run a built-in query on a snapshot folder. Queries that train a model default to the jobs' training settings."""
    query = all_queries()[options.name]
    configs = {
        "search": _build_search_config(options),
        "params": BoostParams(options.fit_trees, options.fit_depth),
    }
    query_kwargs = {
        name: config
        for name, config in configs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(_create_session(options), options.snapshot, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )


def _add_deployment_options(parser: argparse.ArgumentParser) -> None:
    _add_session_options(parser)
    parser.add_argument(
        "--root",
        required=True,
        help="the folder of the tables, their progress and the models",
    )
    for name in (
        "namespace",
        "bronze_table",
        "silver_table",
        "gold_table",
        "model_name",
    ):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=getattr(Lakehouse, name),
            help="(%(default)s)",
        )
    parser.add_argument("--quarantine-table", help="(SILVER_TABLE_quarantine)")
    parser.add_argument(
        "--partition-grain", choices=PARTITION_GRAINS, default=Lakehouse.partition_grain
    )
    parser.add_argument(
        "--max-files-per-batch",
        type=int,
        default=Lakehouse.max_files_per_batch,
        metavar="N",
    )
    parser.add_argument(
        "--registry-folder",
        help="an existing registry to use instead of the one below the root",
    )


def _add_landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", help="the folder that CSV files are delivered to (ROOT/landing)"
    )


def _add_parsing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable date instead of setting it aside",
    )


def _add_preview_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--preview",
        action="store_true",
        help="show a short check of the table, which scans it",
    )


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trials",
        type=int,
        default=FULL_SEARCH.trials,
        help="candidates to fit (%(default)s)",
    )
    parser.add_argument(
        "--parallel-trials", type=int, default=FULL_SEARCH.parallelism, metavar="N"
    )
    parser.add_argument(
        "--trees",
        type=int,
        nargs=2,
        default=FULL_SEARCH.n_estimators,
        metavar=("LEAST", "MOST"),
    )
    parser.add_argument("--seed", type=int, default=FULL_SEARCH.seed)


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    _add_search_options(parser)
    parser.add_argument(
        "--diagnostics",
        choices=("none", "refit", "all"),
        default="refit",
        help="models to inspect",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Options], object], *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("setup", _setup, _add_deployment_options, _add_landing_options)
    add_command(
        "run",
        _run,
        _add_deployment_options,
        _add_landing_options,
        _add_parsing_options,
        _add_training_options,
    )
    add_command(
        "ingest",
        _ingest,
        _add_deployment_options,
        _add_landing_options,
        _add_preview_options,
    )
    add_command(
        "transform",
        _transform,
        _add_deployment_options,
        _add_parsing_options,
        _add_preview_options,
    )
    release_parser = add_command("release", _release, _add_deployment_options)
    release_parser.add_argument(
        "corrections", help="a Parquet table of file_path, date_text and game_date"
    )
    withdraw_parser = add_command("withdraw", _withdraw, _add_deployment_options)
    withdraw_parser.add_argument(
        "paths", nargs="+", metavar="PATH", help="a file_path as bronze has it"
    )
    add_command("check-model", _check_model, _add_deployment_options)
    add_command(
        "train", _train, _add_deployment_options, _add_training_options
    ).add_argument("--alias", default=CHALLENGER)
    add_command("evidence", _evidence, _add_deployment_options).add_argument(
        "--alias", default=CHALLENGER
    )
    add_command("promote", _promote, _add_deployment_options).add_argument(
        "--version", type=int
    )
    add_command("score", _score, _add_deployment_options, _add_preview_options)
    add_command("rescore", _rescore, _add_deployment_options)
    add_command("monitor", _monitor, _add_deployment_options)
    add_command("queries", _queries)
    query_parser = add_command(
        "query", _query, _add_session_options, _add_search_options
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "snapshot", help="a folder with one TABLE.parquet per table"
    )
    query_parser.add_argument(
        "--fit-trees",
        type=int,
        default=BoostParams.n_estimators,
        help="of a single fit (%(default)s)",
    )
    query_parser.add_argument(
        "--fit-depth",
        type=int,
        default=BoostParams.max_depth,
        help="of a single fit (%(default)s)",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _report_to_dict(report: object) -> dict[str, object]:
    return {
        field.name: getattr(report, field.name)
        for field in fields(report)
        if field.repr
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    try:
        result = options.action(options)
    except PlatewiseError as exc:
        print(f"platewise: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, default=_report_to_dict))
    return 0
