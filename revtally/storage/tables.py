"""Parquet tables with atomic commits, for jobs that must survive a failure mid-write.

New rows are written to a new folder, called a segment, and become visible once the table's manifest
lists that segment and its live partitions. Nothing is modified or deleted in place, so readers
always see a consistent snapshot. A table supports one writer at a time. To adopt a transactional
table format, reimplement `PartitionedTable` and `KeyedTable`.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from revtally.functions.membership import is_in
from revtally.operators.versions import get_max_row_per_key
from revtally.storage.folder import Folder, VersionedMetadata
from revtally.storage.scratch import write_and_reread

MAX_CHANGE_SEGMENTS = 8
NUM_KEY_BUCKETS = 256

Partition = int | date


@dataclass(frozen=True)
class StagedSegment:
    """Rows that are written and can be validated, but are not yet committed to the table."""

    name: str
    rows: DataFrame
    partitions: list[Partition]


class _StoredTable:
    _hidden_columns: tuple[str, ...] = ()

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        partition_column: str,
        /,
        **options,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._column = partition_column
        self._definition = {"schema": self.schema.toNullable().toDDL(), **options}
        empty_manifest = {"segments": {}, "facts": {}, "batch_id": -1}
        self._note = VersionedMetadata(folder / "_versions", empty_manifest)

    @property
    def _segments(self) -> dict:
        return self._note.content["segments"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._note.version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch of the table's input stream is already committed."""
        return batch_id <= self._note.content["batch_id"]

    def partitions(self) -> set[Partition]:
        """Return the table's live partition values."""
        return set().union(*map(self._live, self._segments))

    def _parse(self, partitions: Iterable[str | int]) -> list[Partition]:
        is_date = any(
            f.name == self._column and f.dataType == DateType() for f in self.schema
        )
        return list(map(date.fromisoformat if is_date else int, partitions))

    def _live(self, name: str) -> set[Partition]:
        return set(self._parse(self._segments[name]["live"]))

    def _typed(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        casts = [
            F.expr(f"cast(`{f.name}` as {f.dataType.simpleString()})")
            for f in self.schema
        ]
        return rows.select(*casts, *extra_columns)

    def _write(self, rows: DataFrame) -> StagedSegment:
        name = f"segment-{uuid4().hex}"
        observation = Observation()
        observed_df = rows.observe(
            observation, F.collect_set(self._column).alias("partitions")
        )
        return StagedSegment(
            name,
            write_and_reread(observed_df, self.folder / name),
            observation.get["partitions"],
        )

    def _scan(
        self, segment_names: Iterable[str], requested: set[Partition]
    ) -> DataFrame:
        """Read the requested partitions in one scan, pruning segments where none is live."""
        live_by_segment = {
            name: live
            for name in segment_names
            if (live := self._live(name)) & requested
        }
        read_schema = ", ".join([self._definition["schema"], *self._hidden_columns])
        paths = [(self.folder / name).path for name in live_by_segment]
        df = self.folder.spark.read.schema(read_schema).parquet(*paths)
        for name, live in live_by_segment.items():
            if not self._segments[name]["whole"]:
                in_other_segment = ~F.col("_metadata.file_path").contains(name)
                df = df.filter(in_other_segment | is_in(self._column, live))
        all_live = set().union(*live_by_segment.values())
        skip_filter = all_live <= requested and all(
            self._segments[name]["whole"] for name in live_by_segment
        )
        return (
            df if skip_filter else df.filter(is_in(self._column, all_live & requested))
        )

    def _without(self, cleared: Iterable[Partition]) -> dict:
        cleared, remaining_segments = set(cleared), {}
        for name, entry in self._segments.items():
            if still_live := self._live(name) - cleared:
                is_fully_live = entry["whole"] and still_live == self._live(name)
                remaining_segments[name] = entry | {
                    "live": sorted(still_live),
                    "whole": is_fully_live,
                }
        return remaining_segments

    @staticmethod
    def _entry(segment: StagedSegment, tier: int = 0) -> dict:
        """Build a segment's manifest entry. `tier` is its compaction level."""
        entry = {"live": sorted(segment.partitions), "whole": True, "tier": tier}
        return {segment.name: entry} if segment.partitions else {}

    def _commit(
        self, segments: dict, batch_id: int | None = None, facts: dict | None = None
    ):
        fields = {"segments": segments, "batch_id": batch_id, "facts": facts}
        updates = {name: value for name, value in fields.items() if value is not None}
        self._note.save(self._note.content | updates | {"table": self._definition})


class PartitionedTable(_StoredTable):
    """A table partitioned by date or file ID that supports appends and partition overwrites.

    Overwriting partitions writes only their new rows, and a partition with no new rows is cleared.
    The manifest's partition lists stay small because they are bounded by the calendar.
    """

    def __init__(self, folder: Folder, schema: StructType | str, partition_by: str):
        super().__init__(folder, schema, partition_by, partition_by=partition_by)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the current rows of the given partitions (all by default)."""
        requested = self.partitions() if partitions is None else set(partitions)
        return self._scan(self._segments, requested)

    def facts(self) -> dict[Partition, dict]:
        """Return the per-partition statistics the writer recorded so readers can avoid a scan."""
        stats = self._note.content["facts"]
        return dict(zip(self._parse(stats), stats.values()))

    def stage(self, rows: DataFrame) -> StagedSegment:
        """Write rows to a new segment without committing it."""
        return self._write(self._typed(rows))

    def publish(
        self,
        segment: StagedSegment | None,
        *,
        clear: Collection[Partition] = (),
        batch_id: int | None = None,
        facts: Mapping[Partition, dict] | None = None,
    ) -> None:
        """Atomically clear the partitions in `clear` and add a segment with its statistics."""
        retained_stats = {
            value: stats for value, stats in self.facts().items() if value not in clear
        }
        merged_stats = {
            str(value): stats
            for value, stats in {**retained_stats, **(facts or {})}.items()
        }
        new_entry = self._entry(segment) if segment else {}
        self._commit(self._without(clear) | new_entry, batch_id, merged_stats)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Remove the rows of the given partitions."""
        self.publish(None, clear=partitions)

    def replace(
        self, rows: DataFrame, partitions: list[Partition] | None = None
    ) -> None:
        """Overwrite the given partitions (all by default) with the matching rows from `rows`."""
        if partitions == []:
            return
        filtered_df = (
            rows if partitions is None else rows.filter(is_in(self._column, partitions))
        )
        segment = self.stage(filtered_df.sortWithinPartitions(self._column))
        self.publish(segment, clear=partitions or self.partitions())

    def compact(self) -> None:
        """Compact each tier with at least `MAX_CHANGE_SEGMENTS` segments, sorting by partition.

        After n appends there are O(log n) segments, and each row has been rewritten O(log n) times.
        """
        tier_counts = Counter(entry["tier"] for entry in self._segments.values())
        for tier in [
            tier for tier, count in tier_counts.items() if count >= MAX_CHANGE_SEGMENTS
        ]:
            other_segments = {
                name: entry
                for name, entry in self._segments.items()
                if entry["tier"] != tier
            }
            tier_df = self._scan(
                self._segments.keys() - other_segments, self.partitions()
            )
            compacted = self.stage(
                tier_df.orderBy(self._column, F.xxhash64(*tier_df.columns))
            )
            self._commit(other_segments | self._entry(compacted, tier + 1))

    def partitions_differing_from(self, rows: DataFrame) -> list[Partition]:
        """Return the partitions that differ from `rows`. Neither side may contain duplicates."""
        counts_df = self.read().unionByName(rows).groupBy(self.schema.names).count()
        changed_df = (
            counts_df.filter(F.col("count") == 1).select(self._column).distinct()
        )
        return [value for (value,) in changed_df.collect()]


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per non-null key that supports upserts and deletes.

    Rows are bucketed by a hash of the first key column. An upsert writes only the changed rows,
    and reads apply them on top of the bucket's compacted rows. A bucket is compacted again once it
    spans more than `MAX_CHANGE_SEGMENTS` segments, without rewriting the whole table.
    """

    _hidden_columns = ("_deleted boolean", "_version int", "_bucket int")

    def __init__(self, folder: Folder, schema: StructType | str, key: list[str]):
        super().__init__(folder, schema, "_bucket", key=key)
        self.key = key

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the buckets of the keys in `near`."""
        if near is None or not self._segments:
            return self._present(self.partitions())
        return self._present(
            {row[0] for row in near.select(self._bucket()).distinct().collect()}
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self._commit(self._entry(self._store(rows), tier=1))

    def upsert(
        self,
        changes_df: DataFrame,
        *,
        delete: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert changes, which must be unique by key. Rows matching `delete` remove their key."""
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        if self._segments:
            new_entry = self._entry(self._store(changes_df, is_deleted))
        else:
            new_entry = self._entry(self._store(changes_df.filter(~is_deleted)), tier=1)
        self._commit(self._segments | new_entry, batch_id)

        segment_counts = Counter(
            bucket for name in self._segments for bucket in self._live(name)
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in segment_counts.items()
            if count > MAX_CHANGE_SEGMENTS
        }:
            # Include buckets above half the threshold, or every later upsert would compact a few.
            buckets_to_compact |= {
                bucket
                for bucket, n in segment_counts.items()
                if 2 * n > MAX_CHANGE_SEGMENTS
            }
            current_df = self._present(buckets_to_compact).withColumn(
                "_bucket", self._bucket()
            )
            compacted = self._store(current_df.hint("rebalance", "_bucket"))
            self._commit(
                self._without(buckets_to_compact) | self._entry(compacted, tier=1)
            )

    def _bucket(self) -> Column:
        bucket_key = F.col(self.key[0]).cast(self.schema[self.key[0]].dataType)
        return F.pmod(F.hash(bucket_key), F.lit(NUM_KEY_BUCKETS))

    def _store(
        self, rows: DataFrame, is_deleted: Column | bool = False
    ) -> StagedSegment:
        metadata = {
            "_deleted": is_deleted,
            "_version": self._note.version,
            "_bucket": self._bucket(),
        }
        segment_df = self._typed(
            rows, *[F.lit(value).alias(name) for name, value in metadata.items()]
        )
        return self._write(segment_df.sortWithinPartitions("_bucket"))

    def _present(self, buckets: set[int]) -> DataFrame:
        change_segments = [
            name for name, entry in self._segments.items() if not entry["tier"]
        ]
        base_df = self._scan(self._segments.keys() - change_segments, buckets).select(
            self.schema.names
        )
        if not change_segments:
            return base_df
        changes_df = self._scan(change_segments, buckets)
        latest_df = (
            get_max_row_per_key(changes_df, self.key, ["_version"])
            if change_segments[1:]
            else changes_df
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            self.schema.names
        )
        return unchanged_df.union(
            latest_df.filter("not _deleted").select(self.schema.names)
        )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a table stored by a job, such as `<out_dir>/tables/deals`."""
    folder = Folder(spark, path)
    manifest = VersionedMetadata(folder / "_versions", None).content
    if manifest is None:
        raise FileNotFoundError(f"no table is stored in {path}")
    table_cls = KeyedTable if "key" in manifest["table"] else PartitionedTable
    return table_cls(folder, **manifest["table"]).read()
