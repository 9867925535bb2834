"""Test data builders and helpers. All players, files and measurements are synthetic."""

import itertools
import json
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.models.ensemble import TreeEnsemble
from platewise.plans.replay import InjectedFailure
from platewise.schema import SILVER, Columns
from platewise.session import create_literal_df
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.snapshot import SNAPSHOT_TABLES
from platewise.sources.tables import MergeTable, stream_parquet

T = TypeVar("T")

BRONZE_EXPORT = SNAPSHOT_TABLES["bronze_records"]


def day(number: float) -> datetime:
    """Return the UTC timestamp `number` days after the start of the test season."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=number)


def table(
    spark: SparkSession, rows: Iterable[Mapping], columns: Columns = SILVER
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_literal_df(
        spark, ([row.get(column) for column in columns] for row in rows), columns
    )


def values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples, nulls first."""
    exprs = [
        F.expr(column) if isinstance(column, str) else column
        for column in columns or ["*"]
    ]
    rows = [tuple(row) for row in df.select(exprs).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _make_lineage(loaded: float, file: str) -> dict:
    timestamps = dict.fromkeys(
        ("file_modification_time", "file_batch_time", "last_update_time"), day(loaded)
    )
    return {"file_name": file, "file_path": f"/landing/{file}", **timestamps}


def pitch(number: int | None, loaded: float = 1, **columns: object) -> dict:
    """Build a silver row for pitch `number` of a fixed plate appearance with a null batter ID."""
    key = {
        "game_date": date(2025, 3, 1),
        "pitcher_id": "007",
        "inning": 1,
        "inning_half": "Top",
        "pa_of_inning": 1,
    }
    return {
        **key,
        "pitch_of_pa": number,
        **_make_lineage(loaded, "a.csv"),
        "silver_processed_time": day(loaded),
        **columns,
    }


def record(
    number: int, loaded: float = 1, file: str = "a.csv", **cells: str | None
) -> dict:
    """Build a bronze export row for pitch `number`, with extra `cells` keyed by CSV header."""
    payload = {
        "Date": "3/1/2025",
        "PitcherId": "007",
        "PitchofPA": str(number),
        **cells,
    }
    return {
        "data": json.dumps(payload, ensure_ascii=False),
        "file_size": 100,
        **_make_lineage(loaded, file),
    }


def build_model(*trees: tuple, base_margin: float = 0.0) -> TreeEnsemble:
    """Build an ensemble from nested tuples: `(value, cover)` or `(feature, threshold, missing_left, left, right)`."""
    nodes = []

    def add_subtree(tree_no: int, node_no: int, node: tuple) -> int:
        if len(node) == 2:
            (value, cover), (feature, threshold, missing_left), (left_no, right_no) = (
                node,
                ("", 0.0, False),
                (-1, -1),
            )
        else:
            feature, threshold, missing_left, left, right = node
            value = 0.0
            left_no = 2 * node_no + 1
            right_no = 2 * node_no + 2
            cover = add_subtree(tree_no, left_no, left) + add_subtree(
                tree_no, right_no, right
            )
        split = {
            "feature": feature,
            "threshold": float(threshold),
            "missing_left": missing_left,
        }
        indices = {
            "tree_no": tree_no,
            "node_no": node_no,
            "left_no": left_no,
            "right_no": right_no,
        }
        nodes.append(
            {
                **indices,
                **split,
                "is_leaf": len(node) == 2,
                "leaf_value": float(value),
                "cover": cover,
            }
        )
        return cover

    for tree_no, tree in enumerate(trees):
        add_subtree(tree_no, 0, tree)
    return TreeEnsemble(pa.Table.from_pylist(nodes), base_margin)


def random_tree(
    rng: random.Random, features: tuple[str, ...], depth: int, pruning: float = 0.2
) -> tuple:
    """Generate a tree for `build_model`. Using few features and thresholds yields repeated and contradictory splits."""
    if depth == 0 or rng.random() < pruning:
        return rng.uniform(-1, 1), rng.randint(1, 50)
    children = [random_tree(rng, features, depth - 1, pruning) for _ in range(2)]
    return (
        rng.choice(features),
        rng.choice([-1, 0, 0.5, 2]),
        rng.random() < 0.5,
        *children,
    )


def stop_at_batch(job: Callable[..., T], batch_no: int) -> T:
    """Fail a streaming job after batch `batch_no` (1-based) is written but not committed, then rerun to completion."""
    batch_counter = itertools.count(1)

    def inject_failure() -> None:
        if next(batch_counter) == batch_no:
            raise InjectedFailure

    with pytest.raises(InjectedFailure):
        job(before_commit=inject_failure)
    return job()


@contextmanager
def stopped_in(owner: object, step: str) -> Iterator[None]:
    """Simulate a crash by patching the function `step` on `owner` to raise, and assert that the block fails there."""

    def inject_failure(*_: object, **__: object) -> None:
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, step, inject_failure)
        yield


@contextmanager
def rows_read_from(stored: MergeTable) -> Iterator[Accumulator]:
    """Yield an accumulator that counts the rows read from a table across all scans in the block."""
    row_count = stored.spark.sparkContext.accumulator(0)
    original_scan = stored._scan

    @F.udf("boolean")
    def count_row() -> bool:
        row_count.add(1)
        return True

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            stored,
            "_scan",
            lambda *args: original_scan(*args).filter(count_row.asNondeterministic()()),
        )
        yield row_count


def corrupt_parquet_files(folder: str) -> None:
    """Overwrite all Parquet files under `folder` with null bytes so that reading any of them fails."""
    for path in Path(folder).rglob("*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))


def register_constant_model(
    lake: Lakehouse,
    margin: float,
    alias: str | None = "prod",
    at: datetime | None = None,
) -> int:
    """Register a model that predicts the same margin for every pitch, and return its version."""
    model_version = lake.registry.register(
        TreeEnsemble.constant(margin), table(lake.spark, [])
    )
    if alias:
        lake.registry.set_alias(alias, model_version.version, at=at)
    return model_version.version


def write_parquet(
    spark: SparkSession, path: Path, rows: Iterable[Mapping], columns: Columns
) -> None:
    """Write rows as a single Parquet file."""
    pq.write_table(table(spark, rows, columns).toArrow(), path)


class StreamSource:
    """A file-based streaming source that tests append to one micro-batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path, columns: Columns = SILVER):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self.stream = stream_parquet(spark, str(folder), columns, max_files=1)

    def send(self, *rows: Mapping) -> DataFrame:
        """Add one batch and return the stream."""
        write_parquet(
            self._spark,
            self._folder / f"{uuid.uuid4().hex}.parquet",
            rows,
            self._columns,
        )
        return self.stream
