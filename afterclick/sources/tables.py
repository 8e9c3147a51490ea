"""Parquet tables with atomic commits, for jobs that incrementally merge into their previous output.

A table consists of *parts* (plain Parquet directories) and a commit file that lists the active ones. A transaction
writes one new part and then the commit file, so an interrupted write leaves the table unchanged. Only one writer at a
time is supported. It deletes its own parts once they are superseded, but never deletes parts from earlier runs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from afterclick.session import tasks_for, with_min_tasks
from afterclick.sources.files import Folder, ManagedFolder
from afterclick.sources.shards import balanced_day_writer, empty_dataframe

# A part is compacted with the newer parts only if it is at most this many times their combined size.
_COMPACTION_RATIO = 2


class _TransactionalTable:
    """Tracks the active parts, per-part metadata and commit metadata (``facts``) of the table at ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, f"{root}/{name}")
        self._own_parts: list[ManagedFolder] = []
        latest = max(
            self._folder.find("part-*/_commit-*.json"),
            key=lambda path: path.split("/")[1],
            default=None,
        )
        self._state = (
            json.loads(self._folder.read_text(latest))
            if latest
            else {"version": 0, "parts": {}, "facts": {}}
        )

    @property
    def facts(self) -> dict[str, Any]:
        """Small metadata values committed atomically with the data, such as a stream offset."""
        return self._state["facts"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._state["version"] > 0

    def unused_parts(self) -> list[str]:
        """Return the paths of orphaned parts from earlier runs. They are safe to delete while no job is writing."""
        return [
            f"{self._folder.path}/{part}"
            for part in self._folder.find("part-*")
            if part not in self._parts
        ]

    @property
    def _parts(self) -> dict[str, Any]:
        return self._state["parts"]

    def _rows_in(self, names: Iterable[str], min_tasks: int = 1) -> DataFrame:
        spark = with_min_tasks(self._spark, min_tasks)
        paths = [f"{self._folder.path}/{name}" for name in names]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self._schema)
        )

    def _new_part(self) -> ManagedFolder:
        self._own_parts.append(ManagedFolder(self._spark, self._folder.path, "part"))
        return self._own_parts[-1]

    def _commit(
        self,
        retained: dict[str, Any],
        part: ManagedFolder,
        stats: Any,
        facts: dict[str, Any],
    ) -> None:
        state = {
            "version": self._state["version"] + 1,
            "parts": retained | {part.name: stats},
            "facts": self.facts | facts,
        }
        part.publish_text(f"_commit-{state['version']:012d}.json", json.dumps(state))
        self._state = state
        for superseded in [
            own_part for own_part in self._own_parts if own_part.name not in self._parts
        ]:
            superseded.remove()
            self._own_parts.remove(superseded)


class DayLog(_TransactionalTable):
    """An append-only table partitioned by day number. Partitions expire as a whole, and rows are never rewritten.

    Each part's metadata holds its row count per day.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str) -> None:
        super().__init__(spark, root, name, schema)
        for part, stats in self._parts.items():
            # Older commits list days without row counts, and JSON keys are always strings.
            counts = stats if isinstance(stats, dict) else dict.fromkeys(stats)
            self._parts[part] = {int(day): count for day, count in counts.items()}

    def days(self) -> list[int]:
        """Return the sorted day numbers that have rows, without reading any files."""
        return sorted({day for days in self._parts.values() for day in days})

    def read(self) -> DataFrame:
        """Read all unexpired day partitions."""
        return self._rows_in(self._day_folders())

    def read_in_bounded_tasks(self) -> DataFrame:
        """Like ``read``, but queries built on the result scale their task count by row count, not compressed size."""
        counts = [count for days in self._parts.values() for count in days.values()]
        n_rows = self.read().count() if None in counts else sum(counts)
        return self._rows_in(self._day_folders(), tasks_for(self._spark, n_rows))

    def append(self, df: DataFrame, day: Column, *order: str, **facts: Any) -> None:
        """Append rows partitioned by ``day``, which must not be null.

        Large batches are sorted by the ``order`` columns so that filters on them benefit from data skipping.
        """
        part = self._new_part()
        writer, counts = balanced_day_writer(df.withColumn("day", day), "day", *order)
        writer.parquet(part.path)
        written_days = (int(name[4:]) for name in part.find("day=*"))
        self._commit(
            self._from(-math.inf),
            part,
            {day_num: counts.get(day_num) for day_num in written_days},
            facts,
        )

    def release_before(self, first_day: int, **facts: Any) -> None:
        """Expire the partitions before ``first_day``."""
        previous_parts = self._parts
        self._commit(self._from(first_day), self._new_part(), {}, facts)
        for own_part in self._own_parts:
            for day in set(previous_parts.get(own_part.name, ())) - set(
                self._parts[own_part.name]
            ):
                own_part.remove(f"day={day}")

    def _day_folders(self) -> list[str]:
        return [
            f"{part}/day={day}" for part, days in self._parts.items() for day in days
        ]

    def _from(self, first_day: float) -> dict[str, dict[int, int | None]]:
        retained = {
            part: {day: days[day] for day in days if day >= first_day}
            for part, days in self._parts.items()
        }
        return {part: days for part, days in retained.items() if days}


class CommittedTable(_TransactionalTable):
    """A table that supports atomic appends and overwrites.

    Once there are ``max_parts`` parts, an append compacts the newest ones, adding older parts for as long as the next
    is comparable to their combined size. Each row is therefore rewritten a logarithmic number of times, and small
    appends do not rewrite a large base part.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        max_parts: int = 64,
    ) -> None:
        super().__init__(spark, root, name, schema)
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the latest snapshot. Call again after the next commit, which may delete this snapshot's files."""
        return self._rows_in(self._parts)

    def append(self, df: DataFrame, **facts: Any) -> None:
        """Append rows, compacting the newest parts if needed."""
        parts, to_merge = dict(self._parts), {}
        if len(parts) >= self._max_parts:
            while parts and (
                not to_merge
                or next(reversed(parts.values()))
                <= _COMPACTION_RATIO * sum(to_merge.values())
            ):
                to_merge.update([parts.popitem()])
        self._write(
            parts, df.unionByName(self._rows_in(to_merge)) if to_merge else df, facts
        )

    def replace(self, df: DataFrame, **facts: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write({}, df, facts)

    def _write(
        self, retained: dict[str, int], df: DataFrame, facts: dict[str, Any]
    ) -> None:
        part = self._new_part()
        df.write.parquet(part.path)
        self._commit(retained, part, part.size(), facts)


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    ``merge`` aggregates any rows with the table's schema to one row per key. An upsert writes only the changed keys,
    so its cost is proportional to the size of the change. Parts that are not yet compacted are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
    ) -> None:
        super().__init__(spark, root, name, schema, max_parts)
        self._merge = merge

    def upsert(self, changes: DataFrame, **facts: Any) -> None:
        """Insert new keys and update existing ones."""
        self.append(changes, **facts)

    def versions(self) -> DataFrame:
        """Return the unmerged rows, one per key and part. Filter to the required keys before merging."""
        return super().read()

    def read(self, *columns: str) -> DataFrame:
        """Return the current row per key, optionally limited to ``columns``, which must cover what ``merge`` needs."""
        versions = self.versions().select(*columns) if columns else self.versions()
        return self._merge(versions) if len(self._parts) > 1 else versions

    def _write(
        self, retained: dict[str, int], df: DataFrame, facts: dict[str, Any]
    ) -> None:
        super()._write(retained, self._merge(df), facts)
