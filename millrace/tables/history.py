"""The metadata recorded in a table's history for each commit."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql.types import DateType, IntegralType, StructType

from millrace.errors import SchemaMismatch
from millrace.functions.names import quoted

HISTORY_SCHEMA = (
    "committed_at timestamp_ntz, operation string, run string, parameters map<string,string>, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, row_count bigint, rows_dropped bigint, "
    "rule_failures map<string,bigint>, progress map<string,bigint>, definition string, "
    "added array<string>, retired array<string>"
)
HIDDEN_PARTITION = "table_part"

# Partition transforms. IDs that differ only in their last six characters share a bucket, so a batch
# of recent IDs touches few partitions.
MONTH = "year({0}) * 100 + month({0})"
DAY_OF_MICROS = "{0} DIV 86400000000"
ID_BUCKET = "pmod(xxhash64(left(string({0}), length(string({0})) - 6)), 256)"


@dataclass(frozen=True)
class Definition:
    """A table's schema, physical layout and the constraints enforced on every write.

    ``partition_by`` creates one directory per value of a low-cardinality date or integer column. Any column
    type is allowed with a ``partition_transform``, an integer SQL expression with ``{0}`` as the column
    placeholder. Data is rewritten at partition granularity.
    ``cluster_by`` co-locates equal values within files to enable data skipping.
    ``generated`` and ``constraints`` map names to SQL expressions.
    """

    schema: StructType
    partition_by: str | None = None
    partition_transform: str | None = None
    cluster_by: str | None = None
    generated: Mapping[str, str] = field(default_factory=dict)
    constraints: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None

    def __post_init__(self):
        # Directory names cannot distinguish empty strings from null, and encode timestamps in the writer's time zone.
        if self.partition_by and not self.partition_transform:
            if not isinstance(
                self.schema[self.partition_by].dataType, (DateType, IntegralType)
            ):
                raise SchemaMismatch(
                    f"only a date or an integer can partition a table, not {self.partition_by}"
                )

    @property
    def hidden(self) -> dict[str, str]:
        """The hidden partition column mapped to its SQL expression; empty without a partition transform."""
        transform = self.partition_transform
        return (
            {HIDDEN_PARTITION: transform.format(quoted(self.partition_by))}
            if transform
            else {}
        )

    @property
    def partitions(self) -> list[str]:
        """The physical partition column name as a list; empty for an unpartitioned table."""
        return list(self.hidden) or ([self.partition_by] if self.partition_by else [])


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit, stored as one row of its history.

    ``paths`` lists all of the snapshot's data directories; the history row stores only those added and retired.
    ``progress`` holds the last applied offset of each source. It is committed in the same row as the
    directories, so offsets and data always stay consistent.
    """

    version_no: int
    committed_at: datetime
    operation: str
    definition: Definition
    paths: tuple[str, ...] = ()
    run: str | None = None
    parameters: Mapping[str, str] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    row_count: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_dropped: int = 0
    rule_failures: Mapping[str, int] = field(default_factory=dict)

    def has_applied(self, source_id: str, offset: int) -> bool:
        """Return whether the source has already been applied up to and including ``offset``."""
        return source_id in self.progress and offset <= self.progress[source_id]

    def to_row(self, base: Version) -> dict[str, Any]:
        """Serialize to a ``HISTORY_SCHEMA`` row plus the version number, storing paths as a diff from ``base``."""
        definition = {
            **vars(self.definition),
            "schema": self.definition.schema.jsonValue(),
        }
        row = {**vars(self), "definition": json.dumps(definition)}
        old, new = set(base.paths), set(row.pop("paths"))
        return {**row, "added": sorted(new - old), "retired": sorted(old - new)}

    @classmethod
    def from_row(cls, row: Mapping[str, Any], paths: Iterable[str]) -> Version:
        """Deserialize a row produced by :meth:`to_row`, given the version's data directories."""
        raw_definition = json.loads(row["definition"])
        definition = Definition(
            **{
                **raw_definition,
                "schema": StructType.fromJson(raw_definition["schema"]),
            }
        )
        values = {
            name: value
            for name, value in row.items()
            if name not in ("added", "retired")
        }
        return cls(
            **{**values, "definition": definition, "paths": tuple(sorted(paths))}
        )


NO_TABLE = Version(-1, datetime.min, "", Definition(StructType()))
