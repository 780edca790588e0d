"""Parquet tables with atomic writes.

Spark's ``overwrite`` and ``append`` modes can leave partial output when a job is interrupted.
Here every write goes to a new numbered subdirectory, a *commit*, which becomes visible only once
its marker file exists. Readers therefore never see a partial write, and an interrupted job can
simply be rerun. Nothing is ever deleted; ``superseded`` lists what a retention job may remove.

Each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablevet.functions.sql import (
    to_aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from tablevet.sources.files import Files

Audit = Callable[[DataFrame], None]

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d{10})-(?P<kind>full|delta)-[0-9a-f]+")


@dataclass(frozen=True)
class _Commit:
    number: int
    folder: str
    schema: StructType
    tag: str | None


class _CommitFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark)
        self._known: dict[str, _Commit] = {}

    def exists(self) -> bool:
        """Return True if at least one write has been committed."""
        return bool(self._commits())

    def superseded(self) -> list[str]:
        """List directories that readers no longer need: replaced commits and aborted writes."""
        commits = self._commits()
        next_number = _next_commit_number(commits)
        earlier_matches = (
            match
            for match in self._commit_names()
            if int(match["number"]) < next_number
        )
        folders = {f"{self.path}/{match.string}" for match in earlier_matches}
        return sorted(folders - {commit.folder for commit in commits})

    def _commit_names(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_COMMIT_NAME_PATTERN.fullmatch, self._files.names_in(self.path)),
            )
        )

    def _commits(self) -> list[_Commit]:
        """Return the latest full commit, if any, and all subsequent deltas, oldest first."""
        active_commits = []
        for match in reversed(self._commit_names()):
            if commit := self._finished(match):
                active_commits.append(commit)
                if match["kind"] == "full":
                    break
        return active_commits[::-1]

    def _finished(self, match: re.Match) -> _Commit | None:
        """Return a directory's commit, or None if it has no marker. Markers are cached once read."""
        folder = f"{self.path}/{match.string}"
        if folder not in self._known and self._files.exists(
            f"{folder}/{_COMMIT_MARKER}"
        ):
            marker = json.loads(self._files.read_text(f"{folder}/{_COMMIT_MARKER}"))
            schema = StructType.fromJson(marker["schema"])
            self._known[folder] = _Commit(
                int(match["number"]), folder, schema, marker["tag"]
            )
        return self._known.get(folder)

    def _readable_commits(self) -> list[_Commit]:
        if commits := self._commits():
            return commits
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def _write(
        self,
        df: DataFrame,
        previous_commits: list[_Commit],
        kind: str,
        partition_by: Sequence[str] = (),
        audit: Audit | None = None,
        tag: str | None = None,
    ) -> None:
        folder = f"{self.path}/{_next_commit_number(previous_commits):010d}-{kind}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(folder)
        if audit is not None:
            audit(self._scan(df.schema, [folder]))
        marker = json.dumps({"schema": df.schema.jsonValue(), "tag": tag})
        self._files.create_text(f"{folder}/{_COMMIT_MARKER}", marker)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .selectExpr(*quote_identifiers(schema.names))
        )


class SnapshotTable(_CommitFolder):
    """A table that is fully overwritten by every write."""

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Audit | None = None,
        tag: str | None = None,
    ) -> None:
        """Write a new snapshot, unless the current one has the same ``tag``.

        ``audit`` receives the written data before commit and can raise to keep the old snapshot.
        """
        commits = self._commits()
        if not _has_commit_tag(commits, tag):
            self._write(df, commits, "full", partition_by, audit, tag)

    def read(self) -> DataFrame:
        latest_commit = self._readable_commits()[-1]
        return self._scan(latest_commit.schema, [latest_commit.folder])


class AppendTable(_CommitFolder):
    """An append-only table."""

    def append(self, df: DataFrame, tag: str | None = None) -> bool:
        """Append rows, unless an earlier commit has the same ``tag``. Return True if appended."""
        commits = self._commits()
        if _has_commit_tag(commits, tag):
            return False
        self._write(df, commits, "delta", tag=tag)
        return True

    def read(self) -> DataFrame:
        commits = self._readable_commits()
        return self._scan(commits[-1].schema, [commit.folder for commit in commits])


class UpsertTable(_CommitFolder):
    """A merge-on-read table that keeps the latest row for each key.

    A write stores only the rows it is given. Once ``max_commits`` commits have accumulated, the
    next write compacts them into one, which also bounds the versions per key that a reader merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_commits: int = 32
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_commits = max_commits

    def put(self, df: DataFrame) -> None:
        """Upsert rows idempotently. ``df`` must contain at most one row per key."""
        commits = self._commits()
        updates_df = df.selectExpr("*", f"{_next_commit_number(commits)}L AS _commit")
        if len(commits) < self.max_commits:
            self._write(updates_df, commits, "delta")
        else:
            self._write(
                self._newest(self._versions(commits).unionByName(updates_df)),
                commits,
                "full",
            )

    def read(self) -> DataFrame:
        commits = self._readable_commits()
        versions_df = self._versions(commits)
        return (versions_df if len(commits) == 1 else self._newest(versions_df)).drop(
            "_commit"
        )

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits[-1].schema, [commit.folder for commit in commits])

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in versions_df.columns if name not in self.keys]
        latest_exprs = to_aliased_columns(
            **{
                name: f"max_by({quote_identifier(name)}, _commit)"
                for name in value_cols
            }
        )
        return (
            versions_df.groupBy(*quote_identifiers(self.keys))
            .agg(*latest_exprs)
            .select(*quote_identifiers(versions_df.columns))
        )


class BucketedTable(_CommitFolder):
    """A table partitioned into numbered buckets. A write overwrites only the buckets in its input."""

    BUCKET = "stored_bucket"

    def replace_buckets(self, df: DataFrame, audit: Audit | None = None) -> None:
        """Overwrite the buckets in ``df``, whose ``BUCKET`` column holds each row's bucket number."""
        self._write(df, self._commits(), "delta", [self.BUCKET], audit)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        commits = self._readable_commits()
        latest_folders = dict(self._bucket_folders(commits))
        folders = [
            folder
            for bucket, folder in latest_folders.items()
            if buckets is None or bucket in buckets
        ]
        columns = [
            column for column in commits[-1].schema if column.name != self.BUCKET
        ]
        return self._scan(StructType(columns), folders)

    def superseded(self) -> list[str]:
        versions = self._bucket_folders(self._commits())
        active_folders = set(dict(versions).values())
        return super().superseded() + [
            folder for _, folder in versions if folder not in active_folders
        ]

    def _bucket_folders(self, commits: list[_Commit]) -> list[tuple[int, str]]:
        return [
            (int(name.partition("=")[2]), f"{commit.folder}/{name}")
            for commit in commits
            for name in self._files.names_in(commit.folder)
            if name.startswith(f"{self.BUCKET}=")
        ]


def _has_commit_tag(commits: list[_Commit], tag: str | None) -> bool:
    return tag is not None and any(commit.tag == tag for commit in commits)


def _next_commit_number(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1
