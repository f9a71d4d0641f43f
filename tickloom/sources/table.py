"""Parquet tables with atomic writes.

Each write goes to a new folder and is committed only when a small versioned JSON manifest lists it:

    <table>/parts/<number>-<id>/*.parquet
    <table>/_versions/<number>.json

An interrupted write leaves only an orphaned folder. Stored files are never modified or deleted.
Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickloom.session import create_small_dataframe
from tickloom.sources.folder import Folder

# At this many parts, the smaller half are compacted. A full rewrite happens only when the later parts together are
# at least as large as the first, i.e. each time the table doubles in size.
PARTS_BEFORE_COMPACTING = 16

# Writer IDs with this prefix identify rows stored in the table, so an overwrite resets their progress.
CONTENT_PREFIX = "content: "

# This sort order lets scans for recent dates or a single ticker skip most of a file using Parquet statistics.
LAYOUT = ("trunc(date, 'year')", "ticker", "date")

type Marks = Mapping[str, int] | None

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Idempotency key that makes a repeated write a no-op. `position` increases with each write by a writer."""

    writer: str
    position: int = 0

    @classmethod
    def of_content(cls, content_id: str) -> "Run":
        """Create a content-based key. The write can be repeated after an overwrite removes its rows."""
        return cls(CONTENT_PREFIX + content_id)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    parts: list[dict] = field(default_factory=list)
    merge_key: list[str] | None = None
    progress: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def includes(self, run: Run) -> bool:
        return run.writer in self.progress and self.progress[run.writer] >= run.position

    def emptied(self) -> "_Commit":
        """Return the base commit for an overwrite, keeping only the commit number and non-content-based runs."""
        progress = {
            writer: position
            for writer, position in self.progress.items()
            if not writer.startswith(CONTENT_PREFIX)
        }
        return _Commit(self.number, progress=progress)


class Table:
    """A transactional Parquet table stored at `path`.

    Each write takes an optional `Run` and returns False if that run is already committed. Its `marks`, such as
    input offsets, are committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def exists(self) -> bool:
        return self._folder.last_version() is not None

    def progress(self, writer: str) -> int | None:
        """Return the position of the writer's last committed run."""
        return self._last_commit().progress.get(writer)

    def marks(self) -> dict[str, int]:
        """Return the latest value of each mark since the last overwrite."""
        return self._last_commit().marks

    def read(
        self,
        or_empty: str | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot. A missing table raises, unless `or_empty` gives a schema for an empty result.

        `only` is a row filter applied before merges are resolved. It must depend only on the merge key.
        """
        commit = self._last_commit()
        only = only or (lambda df: df)
        if commit.schema is None:
            if or_empty is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return only(create_small_dataframe(self.spark, [], or_empty).limit(0))
        df = only(self._scan(commit, commit.parts))
        merge_parts = [part for part in commit.parts[1:] if part["merged"]]
        if merge_parts:
            df = _drop_superseded_rows(
                df, only(self._scan(commit, merge_parts)), commit.merge_key
            )
        if commit.merge_key:
            df = df.filter("NOT _deleted")
        return df.drop("_commit", "_deleted")

    def highest(self, column: str):
        """Return an upper bound for `column`. Includes superseded rows to avoid resolving merges."""
        commit = self._last_commit()
        return self._scan(commit, commit.parts).agg(F.max(column)).first()[0]

    def last_written(self, run: Run | None = None) -> DataFrame:
        """Return the rows added by the latest write, or by the latest from `run.writer` since the last compaction."""
        commit = self._last_commit()
        matching_parts = [
            part for part in commit.parts if run is None or part["writer"] == run.writer
        ]
        return (
            self._scan(commit, matching_parts[-1:])
            .filter("NOT _deleted")
            .drop("_commit", "_deleted")
        )

    def write(
        self, df: DataFrame, mode: str, run: Run | None = None, marks: Marks = None
    ) -> bool:
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be append or overwrite, not {mode!r}")
        return self._commit(df, run, marks, overwrite=mode == "overwrite")

    def append(
        self, df: DataFrame, run: Run | None = None, marks: Marks = None
    ) -> bool:
        return self.write(df, "append", run, marks)

    def overwrite(
        self, df: DataFrame, run: Run | None = None, marks: Marks = None
    ) -> bool:
        return self.write(df, "overwrite", run, marks)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        run: Run | None = None,
        delete: str = "false",
        marks: Marks = None,
    ) -> bool:
        """Upsert `df`, replacing all stored rows with a matching `key`. Key columns must not be null.

        Rows matching the `delete` condition are tombstones: they delete stored rows and are not inserted.
        Only the changes are written, and `read` applies them (merge-on-read).
        """
        return self._commit(df, run, marks, merge_key=list(key), delete=delete)

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads have no merges to resolve. Preserves runs and marks."""
        last_commit = self._last_commit()
        part = self._new_part(
            last_commit,
            self.read().selectExpr(
                "*", f"{last_commit.number}L AS _commit", "false AS _deleted"
            ),
        )
        self._publish(replace(last_commit, parts=[part], merge_key=None))

    def _last_commit(self) -> _Commit:
        return _Commit(**json.loads(self._folder.last_version() or "{}"))

    def _scan(self, commit: _Commit, parts: list[dict]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add("_commit", "long")
            .add("_deleted", "boolean")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part['folder']}" for part in parts)
        )

    def _commit(
        self,
        df: DataFrame,
        run: Run | None,
        marks: Marks,
        overwrite: bool = False,
        merge_key: list[str] | None = None,
        delete: str = "false",
    ) -> bool:
        last_commit = self._last_commit()
        if run and last_commit.includes(run):
            log.warning("%s already has %s, so nothing is written", self.path, run)
            return False
        if last_commit.schema is None and not overwrite and self._holds_other_files():
            raise ValueError(
                f"a new table would hide the files in {self.path}; first write their rows to a table"
            )
        if overwrite:
            last_commit = last_commit.emptied()
        elif len(last_commit.parts) >= PARTS_BEFORE_COMPACTING:
            self._reduce_parts(last_commit)
            last_commit = self._last_commit()
        if merge_key and last_commit.merge_key not in (None, merge_key):
            raise ValueError(
                f"{self.path} was merged by {last_commit.merge_key}; compact it to use {merge_key}"
            )
        schema = (
            self._widened(StructType.fromJson(last_commit.schema), df.schema)
            if last_commit.schema
            else df.schema
        )

        annotated_df = df.selectExpr(
            "*",
            f"{last_commit.number + 1}L AS _commit",
            f"({delete}) IS TRUE AS _deleted",
        )
        commit = replace(
            last_commit,
            schema=schema.jsonValue(),
            parts=[
                *last_commit.parts,
                self._new_part(last_commit, annotated_df, merge_key is not None, run),
            ],
            merge_key=merge_key or last_commit.merge_key,
            progress=last_commit.progress | ({run.writer: run.position} if run else {}),
            marks=last_commit.marks | dict(marks or {}),
        )
        self._publish(commit)
        return True

    def _reduce_parts(self, last_commit: _Commit) -> None:
        base_part = last_commit.parts[0]
        delta_parts = sorted(last_commit.parts[1:], key=lambda part: -part["bytes"])
        if sum(part["bytes"] for part in delta_parts) >= base_part["bytes"]:
            return self.compact()
        # Rows keep their original commit number, so compacted parts supersede the same rows as before.
        large_parts = delta_parts[: (len(delta_parts) - 1) // 2]
        small_parts = delta_parts[(len(delta_parts) - 1) // 2 :]
        groups = {
            is_merge: [part for part in small_parts if part["merged"] == is_merge]
            for is_merge in (False, True)
        }
        compacted = [
            self._new_part(last_commit, self._scan(last_commit, parts), is_merge)
            for is_merge, parts in groups.items()
            if parts
        ]
        self._publish(
            replace(
                last_commit,
                parts=[
                    base_part,
                    *compacted,
                    *(part for part in last_commit.parts if part in large_parts),
                ],
            )
        )

    def _new_part(
        self,
        last_commit: _Commit,
        df: DataFrame,
        is_merge: bool = False,
        run: Run | None = None,
    ) -> dict:
        if {"ticker", "date"} <= set(df.columns):
            df = df.sortWithinPartitions(*map(expr, LAYOUT))
        folder = f"parts/{last_commit.number + 1}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return {
            "folder": folder,
            "bytes": self._folder.size(folder),
            "merged": is_merge,
            "writer": run and run.writer,
        }

    def _publish(self, pending_commit: _Commit) -> None:
        commit = replace(pending_commit, number=pending_commit.number + 1)
        self._folder.add_version(json.dumps(asdict(commit)), commit.number)

    def _holds_other_files(self) -> bool:
        return any(
            name != "parts" and not name.startswith(("_", "."))
            for name in self._folder.names()
        )

    def _widened(
        self, stored_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        """Merge new columns into the stored schema, rejecting type changes. Existing rows read new columns as null."""
        stored_types = {
            column.name: column.dataType.simpleString() for column in stored_schema
        }
        for column in incoming_schema:
            if stored_types.get(column.name) not in (
                None,
                column.dataType.simpleString(),
            ):
                raise ValueError(
                    f"{self.path} holds {column.name} as {stored_types[column.name]}"
                )
        return StructType(
            [
                *stored_schema,
                *(
                    column
                    for column in incoming_schema
                    if column.name not in stored_types
                ),
            ]
        )


def _drop_superseded_rows(
    df: DataFrame, changes: DataFrame, key: list[str]
) -> DataFrame:
    changed_keys = changes.selectExpr(
        *(f"{name} AS _merged_{name}" for name in (*key, "_commit"))
    ).distinct()
    is_superseded = " AND ".join(
        [*(f"{name} = _merged_{name}" for name in key), "_commit < _merged__commit"]
    )
    return df.join(changed_keys, expr(is_superseded), "left_anti")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` as a `Table`, falling back to plain Parquet for externally written data."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
