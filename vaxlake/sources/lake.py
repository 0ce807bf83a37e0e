"""A lake of Parquet tables with keyed appends and all-or-nothing commits.

Layout of a table ``<root>/<name>``::

    <root>/<name>/v000001/b-<batch id>/part-*.parquet   batches of a version
    <root>/_staging/<batch id>/                         what is being written

Readers take the highest version. A batch is written in full under
``_staging`` and then renamed into that version, and new contents of a whole
table are renamed into the table folder as the next version. Either way one
rename commits, so a stop at any point leaves the old rows or the new ones,
whole. Earlier versions stay for readers that still use them; delete them as
your retention rules say. Directory renames are atomic on HDFS and local file
systems; on object stores use a file system with atomic rename. One writer per
table is assumed: plain Parquet has no transactions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaxlake.sources.files import files_needed


class Lake:
    """Parquet tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._Path(self.path(name)))

    def _folders(self, path: str, prefix: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        names = (s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())
        return sorted(n for n in names if n.startswith(prefix))

    def _version(self, name: str) -> int:
        """Number of the table's current version; 0 when it has none."""
        return max((int(v[1:]) for v in self._folders(self.path(name), "v")), default=0)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:06d}"

    def current_path(self, name: str) -> str:
        """Folder of the table's current version."""
        return self._version_path(name, self._version(name))

    def _batches(self, name: str) -> list[str]:
        current = self.current_path(name)
        return [f"{current}/{b}" for b in self._folders(current, "b-")]

    def last_batch_id(self, name: str) -> str | None:
        """The highest batch id; ids given to ``append`` come after generated ones."""
        batches = self._batches(name)
        return batches[-1].rsplit("/b-", 1)[1] if batches else None

    def scratch_path(self, purpose: str) -> str:
        """A new folder path for intermediate data of one run, hidden from readers."""
        return f"{self.root}/_work/{purpose}-{uuid.uuid4().hex}"

    def drop_scratch(self, path: str) -> None:
        """Delete a folder obtained from ``scratch_path`` in this run."""
        if not path.startswith(f"{self.root}/_work/"):
            raise ValueError("only folders from scratch_path can be dropped")
        self._fs.delete(self._Path(path), True)

    # -- reading -----------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read every committed batch of a table; lower-case column names."""
        batches = self._batches(name)
        if not batches:
            raise FileNotFoundError(f"lake table {name!r} does not exist under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*batches)
        return lowercase_columns(df)

    # -- writing -----------------------------------------------------------
    def has_batch(self, name: str, batch_id: str) -> bool:
        """True when a batch with this id has been committed to the table."""
        return self._fs.exists(self._Path(f"{self._version_path(name, self._version(name))}/b-{batch_id}"))

    def _rename(self, staged: str, target: str) -> None:
        place = self._Path(target)
        self._fs.mkdirs(place.getParent())
        # A rename onto an existing folder would move the staged one inside it.
        if self._fs.exists(place) or not self._fs.rename(self._Path(staged), place):
            raise OSError(f"could not commit {target}")

    def _commit(self, name: str, df: DataFrame, batch_id: str | None = None) -> str:
        version = self._version(name)
        if not version:
            return self.replace(name, df, batch_id=batch_id)
        batch = batch_id or _generated_id()
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        target = f"{self._version_path(name, version)}/b-{batch}"
        self._rename(staging, target)
        return target

    def create_if_absent(self, name: str, schema: StructType | str) -> bool:
        """Create an empty table with ``schema`` unless it exists; True when created."""
        if self._batches(name):
            return False
        self._commit(name, self.spark.createDataFrame([], schema).coalesce(1))
        return True

    def append(self, name: str, df: DataFrame, batch_id: str | None = None) -> bool:
        """Append ``df`` as one committed batch; columns are aligned by name.

        With ``batch_id`` the append is idempotent: a batch id already
        committed is skipped (returns False), so a retried micro-batch lands once.
        """
        if batch_id is not None and self.has_batch(name, batch_id):
            return False
        if self._batches(name):
            current = self.read(name)
            df = df.select(*current.columns)
        self._commit(name, df, batch_id=batch_id)
        return True

    def append_new_keys(self, name: str, batch: DataFrame, keys: list[str], null_safe: bool = True,
                        target_filter: Column | None = None, cluster_by: str | None = None) -> DataFrame:
        """Create the table from ``batch`` if absent, else append the batch rows whose key is new.

        The batch is compared with the table only, so rows sharing a key inside
        one batch all land. With ``null_safe`` NULL key parts equal NULL, and a
        re-run appends nothing; with plain equality a row with any NULL key part
        never matches and appends on every run. Returns the rows committed.

        ``target_filter`` limits the table rows compared with the batch; use it
        only when no row outside it can share a key with the batch (for
        instance a date window when the date is part of the key), so the scan
        skips the rest of the table. ``cluster_by`` sorts each written file by
        that column, which keeps such skipping effective.
        """
        def clustered(rows: DataFrame) -> DataFrame:
            return rows if cluster_by is None else rows.sortWithinPartitions(cluster_by)

        batch = lowercase_columns(batch)
        if not self._batches(name):
            committed = self._commit(name, clustered(batch))
            return self.spark.read.schema(batch.schema).parquet(committed)
        target = self.read(name)
        if target_filter is not None:
            target = target.where(target_filter)
        new_rows = new_rows_by_key(batch.select(*target.columns), target, keys, null_safe)
        # The rows are written to staging before the batch becomes visible, so
        # the anti-join never sees its own output; return what was committed.
        committed = self._commit(name, clustered(new_rows))
        return self.spark.read.schema(target.schema).parquet(committed)

    def replace(self, name: str, df: DataFrame, batch_id: str | None = None) -> str:
        """Replace a table's contents whole, as one batch; returns the batch's path.

        ``df`` may read the table itself: the version that it reads stays.
        """
        batch = batch_id or _generated_id()
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{staging}/b-{batch}")
        target = self._version_path(name, self._version(name) + 1)
        self._rename(staging, target)
        return f"{target}/b-{batch}"


def _generated_id() -> str:
    return f"0-{uuid.uuid4().hex}"


def compact_table(lake: Lake, name: str, num_files: int, cluster_by: str | None = None) -> DataFrame:
    """Rewrite a table's committed batches as ``num_files`` files, or more if they would be very large, all or nothing.

    Appends (one folder per batch, one per micro-batch for streams) leave many
    small folders; compacting keeps listing and scan planning cheap. The new
    batch keeps the highest batch id, so the last micro-batch of a stream, the
    only one that can be replayed, is still known to have landed. ``cluster_by``
    sorts the rows by a column, so that scans that filter on it skip files.
    """
    rows = lake.read(name)
    num_files = files_needed(lake.spark, lake.current_path(name), num_files)
    if cluster_by is None:
        rows = rows.repartition(num_files)
    else:
        rows = rows.repartitionByRange(num_files, cluster_by).sortWithinPartitions(cluster_by)
    lake.replace(name, rows, batch_id=lake.last_batch_id(name))
    return lake.read(name)


def reload_table(lake: Lake, name: str, folder: str) -> DataFrame:
    """Empty a lake table and reload it from every Parquet file in ``folder``, all or nothing."""
    rows = lowercase_columns(lake.spark.read.parquet(folder))
    lake.replace(name, rows)
    return lake.read(name)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide raise."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool):
    """Join condition equating ``keys`` of two frames, NULL-safe or plain."""
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def new_rows_by_key(batch: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Batch rows whose key equals no target key (anti join on a composite key).

    Only the de-duplicated key columns of the target are shuffled.
    """
    target_keys = target.select(*keys).distinct()
    return batch.join(target_keys, key_condition(batch, target_keys, keys, null_safe), "left_anti")


def union_batches(dfs: list[DataFrame]) -> DataFrame:
    """UNION ALL of same-schema frames, aligned by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_window(df: DataFrame, column: str, since, until, closed: str = "both") -> DataFrame:
    """Keep rows whose ``column`` lies in a window: closed ``both``, ``left`` or ``none``.

    Bounds are compared with the raw column, so with timestamp columns a date
    bound means midnight and later times on the ``until`` day are out.
    """
    c = F.col(column)
    lo = F.lit(since).cast(df.schema[column].dataType)
    hi = F.lit(until).cast(df.schema[column].dataType)
    if closed == "both":
        cond = (c >= lo) & (c <= hi)
    elif closed == "left":
        cond = (c >= lo) & (c < hi)
    elif closed == "none":
        cond = (c > lo) & (c < hi)
    else:
        raise ValueError(f"closed must be 'both', 'left' or 'none', not {closed!r}")
    return df.where(cond)
