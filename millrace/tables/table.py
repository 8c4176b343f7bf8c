"""Read and write operations for versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import ConcurrentWrite, NotAppendOnly, TableExists, UnknownVersion
from millrace.functions.names import quote_identifiers
from millrace.operators import changes
from millrace.operators.changes import Clause, Delete, Insert
from millrace.operators.quality import Rule, require_rules
from millrace.operators.schemas import as_struct, merge_schemas
from millrace.operators.sizing import computed_once
from millrace.session import make_scratch_path
from millrace.sources.folder import Folder
from millrace.sources.ledger import Ledger
from millrace.tables import parts
from millrace.tables.audit import WriteResult, write_audited
from millrace.tables.history import HISTORY_SCHEMA, NO_TABLE, Definition, Version
from millrace.tables.naming import point_views_to_version

Progress = Mapping[str, int]


class Table:
    """A handle to the table at a location, which need not exist yet. Every write returns the new version.

    Supports concurrent readers, but only one writer at a time. Set ``run`` to tag this handle's
    commits with a job run name.
    """

    def __init__(self, spark: SparkSession, location: str):
        if not set(location).isdisjoint("*?[]{}"):
            raise ValueError(
                f"Spark would read this location as a name pattern: {location}"
            )
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.path
        self.run: str | None = None
        self.versions = Ledger(
            spark, f"{self.location}/history", HISTORY_SCHEMA, "version_no"
        )
        self.expiries = Ledger(
            spark,
            f"{self.location}/expiries",
            "oldest_readable bigint, folders array<string>",
        )
        self._names = Ledger(spark, f"{self.location}/names", "names array<string>")
        self._head = NO_TABLE

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Table:
        """Return a handle to an unused location in the shared scratch space."""
        return cls(spark, make_scratch_path(spark, label))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.latest() is not NO_TABLE

    def latest(self) -> Version:
        """Return the latest version, or ``NO_TABLE`` if the table does not exist."""
        if len(self.versions) > self._head.version_no + 1:
            self._head = self._with_folders(self.versions.last())
        return self._head

    def version(self, version_no: int | None = None) -> Version:
        """Return the metadata of a version, by default the latest."""
        head = self.latest()
        if head is NO_TABLE:
            raise UnknownVersion(f"there is no table at {self.location}")
        if version_no is None or version_no == head.version_no:
            return head
        if not 0 <= version_no < head.version_no:
            raise UnknownVersion(
                f"version {version_no} does not exist; the newest is {head.version_no}"
            )
        row = self.versions.rows().where(f"version_no = {version_no}").first()
        if row is None:
            raise UnknownVersion(
                f"version {version_no} of {self.location} does not exist"
            )
        return self._with_folders(row.asDict())

    def folders(self, start: int, end: int | None = None) -> DataFrame:
        """Return each ``folder`` referenced by versions ``start`` through ``end``, by default the latest."""
        commits_df = (
            self.versions.rows()
            if end is None
            else self.versions.rows().where(f"version_no <= {end}")
        )
        added_df = commits_df.select(
            "version_no",
            F.explode(self._added()).alias("folder"),
            F.lit(True).alias("live"),
        )
        retired_df = commits_df.where(f"version_no <= {start}").select(
            "version_no", F.explode("retired"), F.lit(False)
        )
        # A restore can re-add retired directories, so use the latest entry for each one.
        status_df = (
            added_df.union(retired_df)
            .groupBy("folder")
            .agg(F.max_by("live", "version_no").alias("live"))
        )
        return status_df.where("live").select("folder")

    def oldest_readable(self) -> int:
        """Return the oldest version number that has not expired."""
        expiry = self.expiries.last()
        return expiry["oldest_readable"] if expiry else 0

    def history(self) -> DataFrame:
        """Return one row per version, latest first, with its commit time, operation, parameters and metrics."""
        commits_df = self.versions.rows().where(
            f"version_no <= {self.version().version_no}"
        )
        history_df = commits_df.drop("progress", "definition", "added", "retired")
        return history_df.selectExpr(
            "*", "nullif(version_no - 1, -1) AS read_version"
        ).orderBy(F.desc("version_no"))

    def register(self, name: str) -> None:
        """Register the table as a persistent catalog view, refreshed by every later write from any handle or run."""
        name = name if "." in name else f"{self.spark.catalog.currentDatabase()}.{name}"
        if name not in self.names():
            self._names.add(names=[*self.names(), name])
        if self.exists():
            point_views_to_version(self.spark, [name], self.latest())

    def names(self) -> list[str]:
        """Return the table's registered catalog names."""
        return entry["names"] if (entry := self._names.last()) else []

    def version_at(self, timestamp: datetime) -> int | None:
        """Return the latest version number committed at or before ``timestamp``. Naive timestamps are treated as UTC."""
        commits_df = self.history().where(
            f"committed_at <= TIMESTAMP_NTZ'{_to_naive_utc(timestamp).isoformat()}'"
        )
        return commits_df.agg(F.max("version_no")).first()[0]

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the snapshot at a version, by default the latest. Later writes do not affect the result."""
        version = self._readable(self.version(version_no))
        return parts.read_paths(self.spark, version.definition, version.paths)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the latest version, pruned to the partition values in ``df``."""
        head = self.version()
        return parts.read_paths(
            self.spark, head.definition, parts.find_target_directories(head, df)
        )

    def read_added(self, after: int, until: int) -> DataFrame:
        """Read the rows appended by versions ``after + 1`` through ``until``, or all rows if ``after`` is -1.

        Compactions in that range are skipped. Any other change raises ``NotAppendOnly``.
        """
        if after < 0:
            return self.read(until)
        definition = self.version(until).definition
        commits_df = self.versions.rows().where(
            F.col("version_no").between(after + 1, until)
        )
        is_rewrite = F.expr(
            "rows_updated != 0 OR rows_deleted != 0 OR (rows_inserted > 0 AND size(retired) > 0)"
        )
        is_expired = F.expr(
            f"rows_inserted > 0 AND version_no < {self.oldest_readable()}"
        )
        invalid_df = commits_df.where(is_rewrite | is_expired).select(
            "version_no", "operation", is_rewrite.alias("rewrote")
        )
        if commit := invalid_df.orderBy("version_no").first():
            if commit.rewrote:
                raise NotAppendOnly(
                    f"version {commit.version_no} of {self.location} is a {commit.operation}"
                )
            raise UnknownVersion(f"version {commit.version_no} has expired")
        added_df = commits_df.where("rows_inserted > 0").select(
            F.explode(self._added())
        )
        return parts.read_paths(
            self.spark, definition, sorted(path for (path,) in added_df.collect())
        )

    def create(
        self,
        schema: StructType | str,
        *,
        if_not_exists: bool = False,
        at: datetime | None = None,
        **definition: Any,
    ) -> Version:
        """Create an empty table. Additional keyword arguments are passed to :class:`Definition`."""
        if not self.exists():
            return self.publish(
                NO_TABLE,
                "CREATE TABLE",
                definition=Definition(as_struct(schema), **definition),
                at=at,
            )
        if not if_not_exists:
            raise TableExists(self.location)
        return self.latest()

    def replace(self, df: DataFrame, **definition: Any) -> Version:
        """Create the table from a query, or replace its data and definition."""
        base = self.latest()
        new_definition = Definition(df.schema, **definition)
        operation = (
            "CREATE TABLE AS SELECT" if base is NO_TABLE else "REPLACE TABLE AS SELECT"
        )
        result = replace(self.stage(new_definition, df), rows_deleted=base.row_count)
        return self.publish(base, operation, result, keep=(), definition=new_definition)

    def append(
        self,
        df: DataFrame,
        *,
        rules: Sequence[Rule] = (),
        evolve: bool = False,
        progress: Progress | None = None,
    ) -> Version:
        """Append rows, applying the data quality rules and counting violations.

        ``evolve`` enables schema evolution: new columns in ``df`` are added to the table, and columns
        missing from ``df`` are null. Existing rows are not rewritten.
        """
        base = self.version()
        definition = write_definition = base.definition
        if evolve:
            definition = write_definition = replace(
                definition, schema=merge_schemas(definition.schema, df.schema)
            )
            supplied_names = {*df.columns, *definition.generated}
            if rules or definition != Definition(
                definition.schema, comment=definition.comment
            ):
                missing_cols = [
                    column
                    for column in definition.schema
                    if column.name not in supplied_names
                ]
                df = df.select(
                    "*",
                    *[
                        F.lit(None).cast(column.dataType).alias(column.name)
                        for column in missing_cols
                    ],
                )
            else:
                # No rule or layout references the missing columns, so they can be omitted from the files.
                write_definition = Definition(
                    StructType(
                        [
                            column
                            for column in definition.schema
                            if column.name in supplied_names
                        ]
                    )
                )
        return self.publish(
            base,
            "APPEND",
            self.stage(write_definition, df, rules),
            definition=definition,
            progress=progress,
        )

    def overwrite(
        self,
        df: DataFrame,
        *,
        rules: Sequence[Rule] = (),
        progress: Progress | None = None,
    ) -> Version:
        """Replace all rows but keep the schema."""
        base = self.version()
        result = replace(
            self.stage(base.definition, df, rules), rows_deleted=base.row_count
        )
        return self.publish(base, "OVERWRITE", result, keep=(), progress=progress)

    def overwrite_partitions(self, df: DataFrame) -> Version:
        """Dynamically overwrite the partitions present in ``df``, leaving all other partitions' files untouched."""
        base = self.version()
        if not base.definition.partition_by:
            raise ValueError(f"{self.location} has no partitions")
        result = self.stage(base.definition, df)
        written_partitions = parts.group_by_partition(result.paths)
        replaced_paths = [
            path
            for path in base.paths
            if parts.get_partition_folder(path) in written_partitions
        ]
        result = replace(
            result,
            rows_deleted=parts.read_paths(
                self.spark, base.definition, replaced_paths
            ).count(),
        )
        retained_paths = [
            path
            for path in base.paths
            if parts.get_partition_folder(path) not in written_partitions
        ]
        return self.publish(base, "OVERWRITE PARTITIONS", result, keep=retained_paths)

    def update(self, condition: str, values: Mapping[str, str]) -> Version:
        """Update rows matching ``condition``. ``values`` maps columns to SQL expressions over the original row."""
        base = self.version()
        affected_paths = parts.find_matching_directories(self.spark, base, condition)
        result, retained_paths = self._rewrite(
            base,
            affected_paths,
            lambda df: changes.update_rows(df, condition, values),
            values,
        )
        return self.publish(
            base,
            "UPDATE",
            result,
            keep=retained_paths,
            parameters={"where": condition, "set": str(dict(values))},
        )

    def delete(self, condition: str | None = None) -> Version:
        """Delete rows matching ``condition``, or all rows if it is omitted."""
        base = self.version()
        if condition is None:
            return self.publish(
                base, "DELETE", WriteResult(rows_deleted=base.row_count), keep=()
            )
        affected_paths = parts.find_matching_directories(self.spark, base, condition)
        result, retained_paths = self._rewrite(
            base, affected_paths, lambda df: changes.delete_rows(df, condition)
        )
        return self.publish(
            base, "DELETE", result, keep=retained_paths, parameters={"where": condition}
        )

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        clauses: Sequence[Clause],
        *,
        null_safe: bool = False,
        progress: Progress | None = None,
        at: datetime | None = None,
    ) -> Version:
        """Merge ``source`` into the table using :func:`millrace.operators.changes.merge_rows`.

        Insert-only merges rewrite no files. If the table is partitioned by a merge key, only the partitions
        present in ``source`` are read.
        """
        base = self.version()
        upsert_clauses = [
            clause for clause in clauses if not isinstance(clause, Delete)
        ]
        assigned_cols = {
            name
            for clause in upsert_clauses
            for name in clause.values or source.columns
        }
        insert_clauses = [clause for clause in clauses if isinstance(clause, Insert)]
        insert_only = not base.paths or len(insert_clauses) == len(clauses)
        with computed_once(
            changes.filter_insertable(source, insert_clauses) if insert_only else source
        ) as source_df:
            affected_paths = parts.find_target_directories(
                base, source_df.select(quote_identifiers(keys))
            )
            if insert_only:
                target_df = parts.read_paths(
                    self.spark, base.definition, affected_paths
                )
                inserts_df = changes.get_rows_to_insert(
                    target_df, source_df, keys, insert_clauses, null_safe=null_safe
                )
                result, retained_paths = (
                    self.stage(
                        base.definition,
                        _drop_unassigned_generated_columns(
                            inserts_df, base, assigned_cols
                        ),
                    ),
                    base.paths,
                )
            else:
                apply_merge = partial(
                    changes.merge_rows,
                    source=source_df,
                    keys=keys,
                    clauses=clauses,
                    null_safe=null_safe,
                )
                result, retained_paths = self._rewrite(
                    base, affected_paths, apply_merge, assigned_cols
                )
        parameters = {"on": ", ".join(keys), "clauses": str(list(clauses))}
        return self.publish(
            base,
            "MERGE",
            result,
            keep=retained_paths,
            parameters=parameters,
            progress=progress,
            at=at,
        )

    def restore(self, version_no: int) -> Version:
        """Restore an earlier version as a new commit, without copying data."""
        base = self.version()
        target = self._readable(self.version(version_no))
        result = WriteResult(
            target.paths, rows_inserted=target.row_count, rows_deleted=base.row_count
        )
        parameters = {"version": str(version_no)}
        return self.publish(
            base,
            "RESTORE",
            result,
            keep=(),
            definition=target.definition,
            parameters=parameters,
        )

    def add_constraints(self, constraints: Mapping[str, str]) -> Version:
        """Add named SQL check constraints for all later writes. Raise ``RuleViolation`` if existing rows violate any."""
        base = self.version()
        require_rules(
            self.read(base.version_no),
            [Rule(name, condition) for name, condition in constraints.items()],
        )
        definition = replace(
            base.definition, constraints={**base.definition.constraints, **constraints}
        )
        return self.publish(
            base, "ADD CONSTRAINT", definition=definition, parameters=constraints
        )

    def stage(
        self, definition: Definition, df: DataFrame, rules: Sequence[Rule] = ()
    ) -> WriteResult:
        """Write rows in the table's layout. They are not visible to readers until :meth:`publish` commits them."""
        return write_audited(self.folder, definition, df, rules)

    def publish(
        self,
        base: Version,
        operation: str,
        result: WriteResult | None = None,
        *,
        keep: Sequence[str] | None = None,
        definition: Definition | None = None,
        parameters: Mapping[str, str] | None = None,
        progress: Progress | None = None,
        at: datetime | None = None,
    ) -> Version:
        """Commit the version after ``base``, combining the paths in ``keep`` (default: all) with those in ``result``.

        ``at`` overrides the commit time when replaying past events. Commit times never decrease. Concurrent
        writes are rejected on a best-effort basis; the table is not locked.
        """
        if self.latest().version_no != base.version_no:
            raise ConcurrentWrite(
                f"version {base.version_no + 1} of {self.location} was written meanwhile"
            )
        if progress and all(
            base.has_applied(source_id, offset)
            for source_id, offset in progress.items()
        ):
            raise ConcurrentWrite(
                f"another run has meanwhile applied {progress} to {self.location}"
            )
        result = result or WriteResult()
        version = Version(
            **vars(result)
            | {
                "paths": tuple(
                    sorted({*(base.paths if keep is None else keep), *result.paths})
                )
            },
            version_no=base.version_no + 1,
            committed_at=max(base.committed_at, _to_naive_utc(at or datetime.now(UTC))),
            operation=operation,
            definition=definition or base.definition,
            run=self.run,
            parameters=dict(parameters or {}),
            progress={**base.progress, **(progress or {})},
            row_count=base.row_count + result.rows_inserted - result.rows_deleted,
        )
        self.versions.add(**version.to_row(base))
        self._head = version
        point_views_to_version(self.spark, self.names(), version)
        return version

    def _with_folders(self, row: Mapping[str, Any]) -> Version:
        paths_df = self.folders(row["version_no"], row["version_no"])
        return Version.from_row(row, (path for (path,) in paths_df.collect()))

    def _added(self) -> Column:
        """Return the ``added`` column, failing on null so that a history without it is not read as an empty table."""
        return F.coalesce(
            "added",
            F.raise_error(
                f"the history of {self.location} does not name its added folders"
            ),
        )

    def _readable(self, version: Version) -> Version:
        if version is not self._head and version.version_no < self.oldest_readable():
            raise UnknownVersion(f"version {version.version_no} has expired")
        return version

    def _rewrite(
        self,
        base: Version,
        affected_paths: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        assigned_cols: Collection[str] = (),
    ) -> tuple[WriteResult, Sequence[str]]:
        """Apply ``transform`` to the affected paths using copy-on-write. Return the write result and retained paths."""
        df = parts.read_paths(self.spark, base.definition, affected_paths)
        retained_paths = sorted(set(base.paths).difference(affected_paths))
        result = self.stage(
            base.definition,
            _drop_unassigned_generated_columns(transform(df), base, assigned_cols),
        )
        if result.rows_inserted or result.rows_updated or result.rows_deleted:
            return result, retained_paths
        for path in result.paths:
            self.folder.discard(path)
        return WriteResult(), base.paths


def _drop_unassigned_generated_columns(
    df: DataFrame, base: Version, assigned_cols: Collection[str]
) -> DataFrame:
    """Drop generated columns that were not explicitly assigned, so that they are recomputed on write."""
    stale_cols = [
        name for name in base.definition.generated if name not in assigned_cols
    ]
    return df.drop(*stale_cols) if stale_cols else df


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
