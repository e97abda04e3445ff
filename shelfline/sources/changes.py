"""Merge-on-read change logs for large tables, so that a batch writes only its changed rows.

Each batch is a numbered directory under ``_changes/<generation>``, which readers merge with the
table. Pending batches are periodically compacted into the table's base files, which starts a new
generation. Earlier generations are never read again, and may be archived or deleted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import workspace
from shelfline.sources.partitioned import PartitionedTable

COMPACTION_INTERVAL = 50


@dataclass(frozen=True)
class ChangeLog:
    """Log of pending changes to the table at ``table_path``. Assumes one writer at a time."""

    spark: SparkSession
    table_path: str

    def read(self) -> DataFrame | None:
        """Return the pending rows with their batch ``version``, or ``None`` if there are none."""
        reader = self.spark.read.option("basePath", self._generation())
        batches = self._batches()
        return reader.parquet(*batches) if batches else None

    def append(self, df: DataFrame) -> None:
        """Append a batch atomically. An interrupted write is not visible to readers."""
        generation_dir = self._generation()
        version = len(workspace.list_subfolders(self.spark, generation_dir))
        df.write.parquet(f"{generation_dir}/version={version}")

    def fold(self, merge: Callable[[DataFrame], None], min_batches: int) -> None:
        """Compact the log once ``min_batches`` are pending. ``merge`` must be idempotent."""
        if len(self._batches()) >= max(min_batches, 1):
            merge(self.read())
            workspace.touch(self.spark, f"{self._generation(ahead=1)}/_OPENED")

    def _generation(self, ahead: int = 0) -> str:
        root = f"{self.table_path}/_changes"
        names = (
            path.rpartition("/")[2]
            for path in workspace.list_subfolders(self.spark, root)
        )
        return f"{root}/{max(map(int, names), default=0) + ahead}"

    def _batches(self) -> list[str]:
        batch_dirs = workspace.list_subfolders(self.spark, self._generation())
        return [
            path
            for path in batch_dirs
            if workspace.exists(self.spark, f"{path}/_SUCCESS")
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with primary key ``keys``, whose upserts are appended to its change log."""

    files: PartitionedTable
    keys: Sequence[str]
    schema: StructType | str
    fold_every: int = COMPACTION_INTERVAL

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(self.files.spark, self.files.path)

    def read(self) -> DataFrame:
        """Read the table with pending changes applied."""
        self.files.recover()
        stored = self.files.read(self.schema)
        pending = self._log.read()
        if pending is None:
            return stored
        return stored.join(pending, list(self.keys), "left_anti").unionByName(
            self._newest(pending)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self._log.append(df)
        self._log.fold(
            lambda pending: self.files.upsert(self._newest(pending), self.keys),
            self.fold_every,
        )

    def _newest(self, pending: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*pending.drop("version").columns), "version")
        return pending.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
