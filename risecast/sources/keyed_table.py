"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

import re
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators.groups import (
    Transform,
    can_broadcast,
    latest_per_key,
    prefilter_by_keys,
    identity,
)
from risecast.sources.files import Folder
from risecast.sources.tables import create_small_df

DELETED = "is_deleted"
COMMIT = "commit_no"
MAX_LIVE_PARTS = 16
# How long segments superseded by compaction remain available to in-flight readers.
RETENTION_SECONDS = 6 * 3600


class Segment(NamedTuple):
    """A Parquet directory holding the net changes of commits ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"commits-{self.first:09d}-{self.last:09d}"


class KeyedTable:
    """A table with one row per key, stored as numbered change sets and resolved last-write-wins.

    Each commit writes only the changed rows to a new segment, which becomes visible once Spark
    writes its ``_SUCCESS`` marker. An interrupted write therefore leaves the table unchanged, and
    readers see a consistent snapshot. Assumes a single writer at a time and non-null keys.

    Files are sorted by ``sort_by`` (default: the keys) to enable data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, {DELETED} boolean, {COMMIT} int"
        self._keys = list(keys)
        self._sort_by = list(sort_by or keys)
        self._written: set[Segment] = set()
        self._superseded_at: dict[Segment, float] = {}

    def last_commit(self) -> int:
        """Return the latest commit number (1-based), or 0 if the table has no commits."""
        segments = self._live_parts()
        return segments[-1].last if segments else 0

    def read(self, row_filter: Transform = identity) -> DataFrame:
        """Read the table as of the latest commit.

        ``row_filter`` is a row-level filter pushed down to every segment's scan. Versions are then
        resolved only for the keys of matching rows, so selective reads shuffle little data.
        """
        segments = self._live_parts()
        df = (
            self._net_changes(segments)
            if row_filter is identity
            else self._selection(segments, row_filter)
        )
        return df.filter(~F.col(DELETED)).drop(DELETED, COMMIT)

    def commit(self, changes: DataFrame) -> DataFrame:
        """Commit a change set with at most one row per key, and return it as written.

        Each row is an upsert, or a delete if its ``is_deleted`` column is true.
        Columns outside the table schema are retained in the change set as an audit record.
        """
        segments = self._live_parts()
        if len(segments) >= MAX_LIVE_PARTS:
            self.compact()
            self.expire()
        commit_no = segments[-1].last + 1 if segments else 1
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        return self._write(
            changes.withColumn(COMMIT, F.lit(commit_no)), Segment(commit_no, commit_no)
        )

    def compact(self) -> None:
        """Merge the most recent segments into one to keep reads cheap.

        An older segment is included only once the newer ones add up to its size, which avoids
        rewriting most of a large table for a few changes.
        """
        segments = self._live_parts()
        sizes = [self._folder.size_of(segment.name) for segment in segments]
        while len(segments) > 2 and sizes[0] > sum(sizes[1:]):
            segments, sizes = segments[1:], sizes[1:]
        if len(segments) < 2:
            return
        compacted = self._net_changes(segments)
        if segments[0].first == 1:
            compacted = compacted.filter(~F.col(DELETED))
        self._write(compacted, Segment(segments[0].first, segments[-1].last))
        self._superseded_at |= dict.fromkeys(
            self._written.intersection(segments), time.monotonic()
        )

    def expire(self, retention_seconds: float = RETENTION_SECONDS) -> None:
        """Delete segments this instance wrote and superseded, once their retention has elapsed."""
        for segment, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= retention_seconds:
                self._folder.remove(segment.name)
                self._written.remove(segment)
                del self._superseded_at[segment]

    def superseded_paths(self) -> list[str]:
        """List all superseded segment paths. Those from earlier runs are left to a retention job."""
        live_segments = self._live_parts()
        latest_commit = self.last_commit()
        return [
            self._folder.child(segment.name)
            for segment in self._parts()
            if segment.last <= latest_commit and segment not in live_segments
        ]

    def _selection(
        self, segments: Sequence[Segment], row_filter: Transform
    ) -> DataFrame:
        """Return the rows matching ``row_filter``, excluding those superseded by a later commit."""
        candidates = row_filter(self._scan(segments))
        if len(segments) < 2:
            return candidates
        versions = prefilter_by_keys(self._scan(segments[1:]), candidates, self._keys)
        latest_commits = versions.groupBy(*self._keys).agg(
            F.max(COMMIT).alias("newest")
        )
        # Avoid an anti join: Spark would push it below ``row_filter``'s joins and shuffle every row.
        joined = candidates.join(latest_commits, self._keys, "left")
        is_current = F.col(COMMIT) == F.coalesce("newest", COMMIT)
        return joined.filter(is_current).select(*candidates.columns)

    def _net_changes(self, segments: Sequence[Segment]) -> DataFrame:
        base_df = self._scan(segments[:1])
        newer_segments = segments[1:]
        if not newer_segments:
            return base_df
        changes = self._scan(newer_segments)
        changed_keys = changes.select(*self._keys)
        if can_broadcast(changed_keys):
            changed_keys = F.broadcast(changed_keys)
        if len(newer_segments) > 1:
            changes = latest_per_key(changes, self._keys, [COMMIT])
        return changes.unionByName(base_df.join(changed_keys, self._keys, "left_anti"))

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return create_small_df(self._spark, [], self._schema)
        paths = [self._folder.child(segment.name) for segment in segments]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, segment: Segment) -> DataFrame:
        path = self._folder.child(segment.name)
        (
            df.sortWithinPartitions(*self._sort_by)
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(path)
        )
        self._written.add(segment)
        return self._spark.read.schema(df.schema).parquet(path)

    def _parts(self) -> list[Segment]:
        matches = (
            re.fullmatch(r"commits-(\d+)-(\d+)", name) for name in self._folder.names()
        )
        return sorted(
            Segment(int(match[1]), int(match[2])) for match in matches if match
        )

    def _live_parts(self) -> list[Segment]:
        """Return the fewest committed segments that cover each commit exactly once, oldest first."""
        live_segments: list[Segment] = []
        for segment in sorted(
            self._parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_contiguous = (
                segment.first == (live_segments[-1].last if live_segments else 0) + 1
            )
            if is_contiguous and self._folder.has(f"{segment.name}/_SUCCESS"):
                live_segments.append(segment)
        return live_segments
