"""Parquet tables with atomic, idempotent writes.

Overwriting a Parquet folder deletes its contents first, and retrying an append after a crash duplicates
rows. Each write therefore goes to a new folder and is committed by a manifest, ``versions/<n>.json``,
that lists the table's current folders and the applied write IDs. Uncommitted writes are never
visible to readers, and writes that have already been applied are skipped.

A table supports one writer at a time; on a conflict, the later commit fails instead of overwriting the other.
"""

import json
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import files
from airtally.session import cached

Transform = Callable[[DataFrame], DataFrame]

# At one batch every ten seconds, readers have an hour to finish, and small files are compacted every ten minutes.
RETAINED_VERSIONS = 360
MAX_FOLDERS = 60
_BULK_TIER = 99


class WriteId(NamedTuple):
    """Idempotency key for a write. Sequence numbers must increase for each writer."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class _Folder(NamedTuple):
    """A data folder in one partition. ``tier`` starts at 0 and increases with each compaction."""

    name: str
    part: str
    tier: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: Sequence[_Folder] = ()
    applied: Mapping[str, int] = field(default_factory=dict)

    def includes(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and write_id.writer in self.applied
            and self.applied[write_id.writer] >= write_id.number
        )

    def folders_of(self, partitions: Collection[str] | None) -> list[_Folder]:
        return [
            folder
            for folder in self.folders
            if partitions is None or folder.part in partitions
        ]


class Table:
    """A table at ``path``, optionally partitioned by one string column of simple values, such as days.

    When a partition has more than ``most_folders`` folders in one tier, they are compacted into one
    folder in the next tier. This keeps the file count low while limiting write amplification.
    Folders written by this instance are deleted ``kept_versions`` commits after being replaced.
    Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str | None = None,
        most_folders: int = MAX_FOLDERS,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._split_by = split_by
        self._most_folders = most_folders
        self._kept_versions = kept_versions
        self._own = files.OwnedPaths(spark)
        self._replaced: deque[tuple[int, Sequence[_Folder]]] = deque()

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions. Later writes do not change the result."""
        return self._scan(self._latest().folders_of(partitions))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current Parquet folder paths for the table or the given partitions."""
        return [
            self._data(folder.name) for folder in self._latest().folders_of(partitions)
        ]

    def progress(self, writer: str) -> int | None:
        """Return the writer's last committed sequence number, if any."""
        return self._latest().applied.get(writer)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values. These are periods or states, so they do not grow with volume."""
        return {
            partition
            for (partition,) in rows.selectExpr(self._split_by).distinct().collect()
        }

    def append(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Append ``rows`` without modifying existing rows."""
        base = self._latest()
        if not base.includes(write_id):
            self._commit(base, self._write(rows), [], write_id)

    def replace(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        base = self._latest()
        if not base.includes(write_id):
            self._commit(base, self._write(rows), base.folders, write_id)

    def replace_parts(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        base = self._latest()
        new_folders = self._write(rows)
        self._commit(
            base, new_folders, base.folders_of({folder.part for folder in new_folders})
        )

    def rewrite(
        self,
        transform: Transform,
        write_id: WriteId | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite the given partitions, or all, with ``transform``. Output rows for other partitions are appended."""
        base = self._latest()
        if not base.includes(write_id):
            self._rewrite(base, transform, write_id, partitions)

    def merge(
        self, rows: DataFrame, combine: Transform, write_id: WriteId | None = None
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of existing and new rows."""

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return combine(existing_df.unionByName(rows))

        base = self._latest()
        if base.includes(write_id):
            return
        if self._split_by is None or not base.folders:
            self._rewrite(base, merge_with_existing, write_id, None)
        else:
            with cached(rows):
                self._rewrite(base, merge_with_existing, write_id, self.parts_of(rows))

    def _rewrite(
        self,
        base: _Version,
        transform: Transform,
        write_id: WriteId | None,
        partitions: Collection[str] | None,
    ) -> None:
        old_folders = base.folders_of(partitions)
        self._commit(
            base, self._write(transform(self._scan(old_folders))), old_folders, write_id
        )

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return rows if self._split_by else rows.hint("rebalance")

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self._schema
            ]
            # WHERE false lets the optimizer detect the empty relation and prune joins and unions with it.
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self._spark.read.schema(self._schema).option("basePath", self._data())
        return reader.parquet(
            *[self._data(folder.name) for folder in folders]
        ).selectExpr(*self._schema.names)

    def _write(self, rows: DataFrame, tier: int = 0) -> list[_Folder]:
        """Stage ``rows`` in uncommitted folders, one per partition."""
        rows = rows.to(self._schema)
        root = f"write=w{uuid.uuid4().hex}"
        if self._split_by is None:
            rows.write.parquet(self._data(root))
            new_folders = [_Folder(root, "", tier)]
        else:
            # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
            rows.hint("rebalance", self._split_by).write.parquet(
                self._data(root), partitionBy=self._split_by
            )
            names = files.list_names(self._spark, self._data(root))
            new_folders = [
                _Folder(f"{root}/{name}", name.partition("=")[2], tier)
                for name in names
            ]
        self._own.add(
            self._data(root), *[self._data(folder.name) for folder in new_folders]
        )
        if not new_folders:
            self._own.remove(self._data(root))
        return new_folders

    def _commit(
        self,
        base: _Version,
        new_folders: Sequence[_Folder],
        old_folders: Sequence[_Folder],
        write_id: WriteId | None = None,
    ) -> None:
        """Commit the version after ``base``, replacing ``old_folders`` with ``new_folders``."""
        folders = sorted({*base.folders, *new_folders} - set(old_folders))
        applied = (
            {**base.applied, write_id.writer: write_id.number}
            if write_id
            else base.applied
        )
        version_file = self._version_file(base.number + 1)
        files.write_text_atomic(
            self._spark,
            version_file,
            json.dumps({"folders": folders, "applied": applied}),
        )
        self._own.add(version_file)
        self._replaced.append((base.number, old_folders))
        self._remove_expired()
        self._compact_if_crowded(_Version(base.number + 1, folders, applied))

    def _compact_if_crowded(self, version: _Version) -> None:
        folder_counts = Counter(
            (folder.part, folder.tier) for folder in version.folders
        )
        for (partition, tier), count in folder_counts.most_common(1):
            if count > self._most_folders:
                to_compact = [
                    folder
                    for folder in version.folders_of([partition])
                    if folder.tier == tier
                ]
                self._commit(
                    version,
                    self._write(self._compacted(self._scan(to_compact)), tier + 1),
                    to_compact,
                )

    def _remove_expired(self) -> None:
        while len(self._replaced) > self._kept_versions:
            version_number, folders = self._replaced.popleft()
            self._own.remove(self._version_file(version_number))
            for folder in folders:
                self._own.remove(self._data(folder.name))
                root = self._data(folder.name.partition("/")[0])
                if not files.list_names(self._spark, root):
                    self._own.remove(root)

    def _latest(self) -> _Version:
        names = files.list_names(self._spark, f"{self._path}/versions")
        if not names:
            return _Version()
        version_number = int(names[-1].removesuffix(".json"))
        manifest = json.loads(
            files.read_text(self._spark, self._version_file(version_number))
        )
        return _Version(
            version_number,
            [_Folder(*folder) for folder in manifest["folders"]],
            manifest["applied"],
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self._path}/versions/{version_number:012d}.json"

    def _data(self, folder: str = "") -> str:
        return f"{self._path}/data/{folder}"


class KeyedTable(Table):
    """A merge-on-read table with one row per key, for cases where ``merge`` would rewrite the whole table.

    Upserts only append, so their cost depends only on the new rows. ``combine`` reduces each key's
    rows to one on every read, and compaction persists the result. It must be associative and
    commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform,
        most_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, schema, most_folders=most_folders)
        self._combine = combine

    def load(self, rows: DataFrame, write_id: WriteId) -> None:
        """Bulk upsert data, such as a backfill, that is too large to compact with regular batches."""
        base = self._latest()
        if not base.includes(write_id):
            self._commit(
                base, self._write(self._combine(rows), _BULK_TIER), [], write_id
            )

    def upsert(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        self.append(self._combine(rows), write_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._combine(super().read(partitions))

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows)
