"""Plain Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Both types are ordinary partitioned tables in the session catalog, written by Spark's built-in writer. Each requires
a single writer at a time and a file system with atomic folder renames. New loads and rewritten partitions are
written to `TABLE.staging` and then moved into place. Replaced partitions are retained in `TABLE.replaced`.
"""

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.errors import PlatewiseError
from platewise.operators.merging import (
    DELETE,
    INSERT,
    MAX_BROADCAST_PITCHES,
    apply_changes,
    mark_as_inserts,
    prefilter_by_keys,
    split_by_candidate_keys,
    with_change_type,
)
from platewise.schema import PITCH_KEY, Columns, to_ddl
from platewise.session import (
    WIDE_ROW_SCAN_SETTINGS,
    cached,
    materialize,
    session_settings,
    create_literal_df,
    utc_now,
)
from platewise.sources import files

PARTITION_GRAINS = ("day", "week", "month", "year")

# By default, Spark's file stream ignores a late-arriving file that is a week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"

# A task sorts the rows that it writes, at about 1 KB each. Large writes are repartitioned by row count, since
# Spark's own rebalancing uses compressed size, which is a poor estimate of sort memory.
_ROWS_PER_WRITER = 200_000
_LARGE_WRITE_TASKS = 5

# In smaller writes, a large partition is split into a few salt buckets to keep the cores busy.
_MODEST_ROWS_PER_SHARE = 12_500
_MODEST_SHARES = 8

# Settings for writes that copy existing files to new ones. A file holds one partition and a task reads at most eight
# files, so the task can keep a writer open for each and skip sorting its rows.
_FILE_TO_FILE = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.maxConcurrentOutputFileWriters": "9",
}

_PLANNED, _PUBLISHED = "_PLANNED", "_PUBLISHED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionSizes = Mapping[str, int]
"""Row counts keyed by partition value, as it appears in the folder name."""


def stream_parquet(
    spark: SparkSession, path: str, columns: Columns, max_files: int
) -> DataFrame:
    """Stream each Parquet file under `path` once, as it arrives, in micro-batches of at most `max_files` files."""
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": ANY_FILE_AGE,
        "maxFilesPerTrigger": max_files,
    }
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(path)


def unique_name(prefix: str) -> str:
    """Generate a unique, timestamped name for a load or folder."""
    return f"{prefix}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def configure_task_sizes(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Return a context manager that limits scan and shuffle tasks before a large write to the write's task size.

    With a fixed partition count, or coalescing by compressed size, per-task hash and sort memory grows with `rows`.
    """
    num_tasks = math.ceil(rows / _ROWS_PER_WRITER)
    if num_tasks <= _LARGE_WRITE_TASKS:
        return nullcontext()
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, {**WIDE_ROW_SCAN_SETTINGS, **shuffle_settings})


def _num_write_tasks(rows: int) -> int:
    return min(math.ceil(rows / _MODEST_ROWS_PER_SHARE), _MODEST_SHARES)


class _PartitionedTable:
    """A folder of Parquet files with one partition column, registered in the catalog as `name`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: Columns,
        partition: Columns,
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.columns = columns
        (self.partition,) = partition
        self._staging = f"{path}.staging"
        self._create_if_absent(partition)

    def _create_if_absent(self, partition: Columns) -> None:
        location = files.qualify_path(self.spark, self.path)
        if self.spark.catalog.tableExists(self.name):
            catalog_path = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
            )["location"]
            if location not in (
                files.qualify_path(self.spark, path)
                for path in (catalog_path, unquote(catalog_path))
            ):
                raise PlatewiseError(
                    f"The table {self.name} is stored at {catalog_path}, not at {location}."
                )
            return
        files.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl({**self.columns, **partition})}) USING parquet "
            f"PARTITIONED BY ({self.partition}) LOCATION :location",
            {"location": location},
        )
        if existing_partitions := self.partitions():
            self._tell_catalog(existing_partitions)

    def _tell_catalog(
        self, written: Collection[str], dropped: Collection[str] = ()
    ) -> None:
        for action, separator, partitions in (
            ("ADD IF NOT", " ", written),
            ("DROP IF", ", ", dropped),
        ):
            values = (
                "NULL" if partition == _NULL_PARTITION else repr(partition)
                for partition in partitions
            )
            if specs := separator.join(
                f"PARTITION ({self.partition} = {value})" for value in values
            ):
                self.spark.sql(f"ALTER TABLE {self.name} {action} EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)

    def _folder(self, partition: str, parent: str | None = None) -> str:
        return f"{parent or self.path}/{self.partition}={partition}"

    def _partitions_in(self, folder: str) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in files.list_names(self.spark, folder)
            if name.startswith(prefix)
        }

    def _scan(self, columns: Columns, partitions: Collection[str] | None) -> DataFrame:
        """Read the whole table, or list and read only the folders of the given partitions."""
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        if partitions is None:
            return reader.parquet(self.path)
        folders = [
            self._folder(partition)
            for partition in sorted(partitions)
            if self.holds(partition)
        ]
        return reader.parquet(*folders) if folders else reader.parquet().limit(0)

    def partitions(self) -> set[str]:
        """Return the existing partition values as they appear in folder names."""
        return self._partitions_in(self.path)

    def holds(self, partition: str) -> bool:
        """Return whether the partition exists."""
        return files.exists(self.spark, self._folder(partition))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows with the declared schema, from all partitions or only the given ones."""
        return self._scan(self.columns, partitions)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging. Jobs call this before reading the table."""
        for attempt_id in files.list_names(self.spark, self._staging):
            self._publish(attempt_id)

    @contextmanager
    def _rewriting(
        self,
        partitions: Collection[str],
        df: DataFrame,
        settings: Mapping[str, str] = WIDE_ROW_SCAN_SETTINGS,
    ) -> Iterator[None]:
        """Stage `df`, which must have the partition column, and replace `partitions` with it on successful exit."""
        attempt_id = unique_name("write")
        staging_folder = files.ManagedFolder(
            self.spark, f"{self._staging}/{attempt_id}"
        )
        with session_settings(self.spark, settings):
            df.write.partitionBy(self.partition).parquet(f"{staging_folder.path}/rows")
        written = self._partitions_in(f"{staging_folder.path}/rows")
        plan = {
            "written": sorted(written),
            "dropped": sorted(set(partitions) - written),
        }
        files.write_text(
            self.spark, f"{staging_folder.path}/{_PLANNED}", json.dumps(plan)
        )
        yield
        self._publish(attempt_id)
        staging_folder.remove()

    def _rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        with self._rewriting(partitions, df):
            pass

    def _publish(self, attempt_id: str) -> None:
        """Commit a staged write if it has a plan. Retrying after an interruption resumes where it left off."""
        folder = f"{self._staging}/{attempt_id}"
        if plan_json := files.read_text(self.spark, f"{folder}/{_PLANNED}"):
            plan = json.loads(plan_json)
            self._replace(attempt_id, plan["dropped"])
            self._tell_catalog(**plan)
            files.move(self.spark, f"{folder}/{_PLANNED}", f"{folder}/{_PUBLISHED}")

    def _replace(self, attempt_id: str, dropped: Collection[str]) -> None:
        staging_path = f"{self._staging}/{attempt_id}/rows"
        backup_path = f"{self.path}.replaced/{attempt_id}"
        existing = self.partitions()
        staged = self._partitions_in(staging_path)
        if existing & {*staged, *dropped}:
            files.make_folder(self.spark, backup_path)
        for partition in sorted({*staged, *dropped}):
            if partition in existing:
                files.move(
                    self.spark,
                    self._folder(partition),
                    self._folder(partition, backup_path),
                )
            if partition in staged:
                files.move(
                    self.spark,
                    self._folder(partition, staging_path),
                    self._folder(partition),
                )


class AppendTable(_PartitionedTable):
    """A table partitioned by load. Appends are atomic and idempotent, so replaying a load does not duplicate it."""

    def __init__(self, spark: SparkSession, name: str, path: str, columns: Columns):
        super().__init__(spark, name, path, columns, {"load_id": "string"})

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Write a load unless it already exists. It may have more columns than earlier loads."""
        if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
            raise ValueError(
                f"A load id has only letters, digits, hyphens and underscores, unlike {load_id!r}."
            )
        load_df = rows.select(
            *self.columns,
            *(column for column in rows.columns if column not in self.columns),
        )
        files.write_if_absent(load_df, self._folder(load_id))
        self._tell_catalog([load_id])

    def mark(self, load_id: str, marker: str) -> None:
        """Write a marker file recording that a step has finished processing the load."""
        if not self.is_marked(load_id, marker):
            files.write_text(self.spark, f"{self._folder(load_id)}/_{marker}", "")

    def is_marked(self, load_id: str, marker: str) -> bool:
        """Return whether the load has the given marker file."""
        return files.exists(self.spark, f"{self._folder(load_id)}/_{marker}")

    def read_with_loads(self) -> DataFrame:
        """Like `read`, but include each row's `load_id`."""
        return self.read().withColumn(self.partition, self._load_of_file())

    def thin_out(self, load_ids: Collection[str], kept: DataFrame) -> None:
        """Rewrite the given loads with only their rows in `kept`. A streaming reader would reprocess those rows."""
        retained_df = kept.filter(F.col(self.partition).isin(list(load_ids))).select(
            *self.columns, self.partition
        )
        self._rewrite(load_ids, retained_df)

    def widen(self, columns: Columns) -> None:
        """Add any missing `columns` to the catalog schema. Existing loads are not rewritten and read them as null."""
        existing_columns = self.spark.table(self.name).columns
        if new_columns := {
            name: sql_type
            for name, sql_type in columns.items()
            if name not in existing_columns
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
            )

    def stream(self, max_files: int, skipped: Collection[str] = ()) -> DataFrame:
        """Stream rows as they are appended. Files in the `skipped` loads are never opened."""
        stream_df = stream_parquet(self.spark, self.path, self.columns, max_files)
        return (
            stream_df.filter(~self._load_of_file().isin(list(skipped)))
            if skipped
            else stream_df
        )

    def _load_of_file(self) -> Column:
        return F.regexp_extract(
            "_metadata.file_path", rf"/{self.partition}=([^/]+)/[^/]+\z", 1
        )


class MergeTable(_PartitionedTable):
    """A table partitioned by the day, week, month or year of `game_date`.

    New pitches are appended, and only the partitions in which a pitch is replaced or deleted are rewritten. The date
    is part of every key, so a row never changes partition. Besides the declared columns the files keep `bookkeeping`
    columns and `merge_action`, which says whether the last merge to write a row inserted or updated it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: Columns,
        grain: str,
        bookkeeping: Columns | None = None,
    ):
        if grain not in PARTITION_GRAINS:
            raise ValueError(
                f"The partition grain must be one of {PARTITION_GRAINS}, not {grain!r}."
            )
        partition_cols = {
            entry.split("=")[0]
            for entry in files.list_names(spark, path)
            if "=" in entry
        }
        if partition_cols - {f"game_{grain}"}:
            raise PlatewiseError(
                f"The table at {path} is partitioned by {sorted(partition_cols)}, not by game_{grain}."
            )
        super().__init__(spark, name, path, columns, {f"game_{grain}": "date"})
        self._grain = grain
        self._stored_columns = {
            **columns,
            **(bookkeeping or {}),
            "merge_action": "string",
        }

    def read_with_bookkeeping(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the metadata columns that exist only in the files."""
        return self._scan(self._stored_columns, partitions)

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` per partition. Partitions are calendar periods, so the result is small enough to collect."""
        return dict(rows.groupBy(self._period_name()).count().collect())

    def belongs_to(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows whose game date falls in one of the partitions."""
        return self._period_name().isin(list(partitions))

    def candidates_for(
        self, rows: DataFrame, sizes: PartitionSizes | None = None
    ) -> DataFrame | None:
        """Return existing rows, with metadata, that may share a key with `rows`, or None if no partitions overlap."""
        existing = self.partitions()
        incoming = (sizes or self.partitions_of(rows)) if existing else {}
        overlap = existing.intersection(incoming)
        return (
            prefilter_by_keys(
                self.read_with_bookkeeping(overlap), rows, sum(incoming.values())
            )
            if overlap
            else None
        )

    def overwrite(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        by_date: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, as in an import or rebuild. Pass approximate `sizes` to skip counting the rows.

        `by_date` holds extra rows already clustered by date, such as those of another `MergeTable`. They skip the shuffle.
        """
        self.recover()
        files.make_folder(self.spark, f"{self.path}.rebuilds/{unique_name('rebuild')}")
        output_df = self._clustered(
            rows, self.partitions_of(rows) if sizes is None else sizes
        )
        self._rewrite(
            self.partitions(),
            (
                output_df
                if by_date is None
                else output_df.unionByName(self._placed(by_date))
            ),
        )

    def rebuilds(self) -> int:
        """Return the number of full overwrites. When it increases, incremental consumers must rescan the table."""
        return len(files.list_names(self.spark, f"{self.path}.rebuilds"))

    def insert(self, rows: DataFrame, sizes: PartitionSizes) -> None:
        """Append pitches known to be absent from the table. `sizes` must list exactly their partitions."""
        files.writer(self._inserted(rows, sizes)).partitionBy(self.partition).parquet(
            self.path
        )
        self._tell_catalog(sizes)

    def classify(self, source: DataFrame) -> DataFrame:
        """Add a `change_type` to each source row by comparing it with the current table state."""
        candidates_df = self.candidates_for(source)
        return (
            mark_as_inserts(source)
            if candidates_df is None
            else with_change_type(source, candidates_df)
        )

    def merge(self, source: DataFrame) -> None:
        """Upsert a source with one row per pitch. The merge is idempotent and safe to retry after a failure."""
        self.recover()
        with cached(self.classify(source)) as changes_df:
            self.apply(changes_df)

    def delete(self, pitches: DataFrame) -> None:
        """Delete rows whose key appears in `pitches`, which must have one row per key."""
        self.recover()
        matched_df = self.classify(pitches.select(*PITCH_KEY)).filter(
            F.col("change_type") != INSERT
        )
        tombstones_df = matched_df.to(StructType.fromDDL(to_ddl(self.columns)))
        with cached(
            tombstones_df.withColumn("change_type", F.lit(DELETE))
        ) as changes_df:
            self.apply(changes_df)

    def apply(self, changes_df: DataFrame) -> None:
        """Like `merge`, for materialized or cached rows whose `change_type` already reflects the current table state.

        Each row is written once. No file is replaced until after the last read of `changes_df`, so it can safely be
        derived from this table.
        """
        counts = changes_df.groupBy(self._period_name()).agg(
            F.count("*"), F.count_if(F.col("change_type") != INSERT)
        )
        rewrite_sizes = {}
        append_sizes = {}
        edit_count = 0
        for partition, row_count, partition_edit_count in counts.collect():
            (rewrite_sizes if partition_edit_count else append_sizes)[
                partition
            ] = row_count
            edit_count += partition_edit_count
        needs_rewrite = self.belongs_to(rewrite_sizes)
        merged_df = (
            self._merged(rewrite_sizes, changes_df.filter(needs_rewrite), edit_count)
            if rewrite_sizes
            else None
        )
        settings = (
            _FILE_TO_FILE
            if edit_count <= MAX_BROADCAST_PITCHES
            else WIDE_ROW_SCAN_SETTINGS
        )
        with (
            nullcontext()
            if merged_df is None
            else self._rewriting(rewrite_sizes, merged_df, settings)
        ):
            if append_sizes:
                self.insert(changes_df.filter(~needs_rewrite), append_sizes)

    def _merged(
        self, incoming: PartitionSizes, changes_df: DataFrame, edit_count: int
    ) -> DataFrame:
        """Apply the changes to the partitions in `incoming` and return their rows, ready to write.

        Existing rows are already clustered by date, so they are copied to new files without a shuffle, and a small set
        of edits is applied inline. For a large set, the candidate rows are materialized once and merged separately.
        """
        target_df = self.read_with_bookkeeping(incoming)
        is_insert = F.col("change_type") == INSERT
        if edit_count <= MAX_BROADCAST_PITCHES:
            updated_df = self._placed(
                self._changed(target_df, changes_df.filter(~is_insert), edit_count)
            )
            if edit_count == sum(incoming.values()):
                return updated_df
            return updated_df.unionByName(
                self._inserted(changes_df.filter(is_insert), incoming)
            )
        candidates_df, unchanged_df = split_by_candidate_keys(
            target_df, changes_df.filter(~is_insert), edit_count
        )
        candidates_df = materialize(candidates_df)
        sizes = Counter(incoming) + Counter(self.partitions_of(candidates_df))
        return self._clustered(
            self._changed(candidates_df, changes_df, edit_count), sizes
        ).unionByName(self._placed(unchanged_df))

    def _inserted(self, rows: DataFrame, sizes: PartitionSizes) -> DataFrame:
        return self._clustered(
            rows.withColumn("merge_action", F.lit("inserted")), sizes
        )

    def _changed(
        self, target: DataFrame, changes_df: DataFrame, edit_count: int
    ) -> DataFrame:
        target, changes_df = (
            df.withColumnRenamed("merge_action", "earlier_action")
            for df in (target, self._conformed(changes_df, {"change_type": "string"}))
        )
        last_action = F.coalesce(
            F.nullif("merge_action", F.lit("kept")), "earlier_action"
        )
        return apply_changes(target, changes_df, edit_count=edit_count).withColumn(
            "merge_action", last_action
        )

    def _period(self) -> Column:
        return (
            F.col("game_date")
            if self._grain == "day"
            else F.trunc("game_date", self._grain)
        )

    def _period_name(self) -> Column:
        return F.coalesce(self._period().cast("string"), F.lit(_NULL_PARTITION))

    def _conformed(self, rows: DataFrame, extra: Columns) -> DataFrame:
        """Conform `rows` to the storage schema followed by `extra`. All declared columns must be present."""
        if missing_columns := self.columns.keys() - set(rows.columns):
            raise PlatewiseError(
                f"Rows for {self.name} lack the columns {sorted(missing_columns)}."
            )
        return rows.to(StructType.fromDDL(to_ddl({**self._stored_columns, **extra})))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._conformed(
            rows.withColumn(self.partition, self._period()), {self.partition: "date"}
        )

    def _clustered(self, rows: DataFrame, sizes: PartitionSizes) -> DataFrame:
        """Cluster each small partition into one file, and salt large partitions in proportion to their size.

        The salt includes the Spark partition ID, which is stable across retries, so even duplicate rows are spread out.
        """
        df = self._placed(rows)
        if sum(sizes.values()) > _LARGE_WRITE_TASKS * _ROWS_PER_WRITER:
            return self._dealt_evenly(df, sizes)
        salt_counts = [
            (partition, count)
            for partition, size in sizes.items()
            if (count := _num_write_tasks(size)) > 1
        ]
        if not salt_counts:
            return df.hint("rebalance", self.partition)
        salt_counts_df = F.broadcast(
            create_literal_df(
                self.spark, salt_counts, {"period": "string", "shares": "int"}
            )
        )
        joined_df = df.join(
            salt_counts_df, self._period_name() == F.col("period"), "left"
        )
        salt = F.pmod(
            F.hash("*", F.spark_partition_id()), F.coalesce("shares", F.lit(1))
        )
        return (
            joined_df.select(*df.columns, salt.alias("salt"))
            .hint("rebalance", self.partition, "salt")
            .drop("salt")
        )

    def _dealt_evenly(self, df: DataFrame, sizes: PartitionSizes) -> DataFrame:
        """Split rows evenly across tasks by cumulative partition size, keeping task size bounded as the table grows.

        Each row is hashed to an offset in its partition's range, or in the full range if `sizes` lacks that partition.
        """
        total_rows = sum(sizes.values())
        min_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            total_rows // _MODEST_ROWS_PER_SHARE,
        )
        num_tasks = max(math.ceil(total_rows / _ROWS_PER_WRITER), min_tasks)
        ranges = zip(sizes, sizes.values(), accumulate(sizes.values()), strict=True)
        range_schema = {
            "period": "string",
            "period_rows": "bigint",
            "period_end": "bigint",
        }
        ranges_df = F.broadcast(create_literal_df(self.spark, ranges, range_schema))
        joined_df = df.join(ranges_df, self._period_name() == F.col("period"), "left")
        range_size, range_end = (
            F.coalesce(column, F.lit(total_rows))
            for column in ("period_rows", "period_end")
        )
        offset = (
            range_end - 1 - F.pmod(F.xxhash64("*", F.spark_partition_id()), range_size)
        )
        assigned_df = joined_df.select(
            *df.columns,
            F.floor(offset * num_tasks / total_rows).cast("int").alias("task"),
        )
        return assigned_df.repartitionById(num_tasks, "task").drop("task")
