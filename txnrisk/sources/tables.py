"""Parquet-backed tables whose writes are safe to retry after a failure.

Every write is staged in a hidden folder and renamed into place on completion, so readers and streams never see a
partial write. Its manifest records the schema and, in ``built_from``, the ``version()`` of its upstream tables, which
jobs use to detect stale data. Data from earlier runs is never deleted.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.operators.records import get_latest_per_key, require_unique_keys
from txnrisk.sources import files
from txnrisk.sources.buckets import BucketSpec

CHANGES_PER_SNAPSHOT = 20
MANIFEST = "_manifest.json"


def _publish_folder(
    df: DataFrame,
    folder: str,
    built_from: Any = None,
    set_aside: str | None = None,
    buckets: BucketSpec | None = None,
) -> None:
    """Stage ``df`` and rename it to ``folder``. If ``set_aside`` is given, an existing folder is moved there first."""
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    staging_path = f"{folder.rpartition('/')[0]}/_staged-{write_id}"
    try:
        manifest = {
            "id": write_id,
            "schema": df.schema.jsonValue(),
            "built_from": built_from,
        }
        if buckets:
            buckets.write(df, staging_path)
            visible_schema = buckets.visible(df).schema.jsonValue()
            manifest |= {
                "schema": visible_schema,
                "file_schema": manifest["schema"],
                "buckets": asdict(buckets),
            }
        else:
            df.write.options(**files.TABLE_COMPRESSION_OPTIONS).parquet(staging_path)
        files.write_text(spark, f"{staging_path}/{MANIFEST}", json.dumps(manifest))
        if set_aside and files.exists(spark, folder):
            files.rename(spark, folder, set_aside)
        files.rename(spark, staging_path, folder)
    except Exception:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise


def _manifest(spark: SparkSession, folder: str) -> dict:
    """Return the folder's manifest, or an empty dict if it has none (e.g. it was written by another tool)."""
    path = f"{folder}/{MANIFEST}"
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}


def _read_folders(
    spark: SparkSession, folders: Sequence[str], described_by: Sequence[str]
) -> DataFrame:
    """Read ``folders`` with the merged schema of the manifests in ``described_by``, or infer it if there are none."""
    manifests = filter(None, (_manifest(spark, folder) for folder in described_by))
    fields = {
        field.name: field
        for manifest in manifests
        for field in StructType.fromJson(manifest["schema"])
    }
    reader = (
        spark.read.schema(StructType(list(fields.values()))) if fields else spark.read
    )
    return reader.parquet(*folders, recursiveFileLookup=True)


class Table:
    """A table that batch jobs overwrite and streams append to, with one folder per micro-batch.

    A batch is identified by its number, or by ``source-number`` when several streams write to one table. Sources may
    have different columns; the table schema is their union.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, _, name = self.path.rpartition("/")
        self.replaced_path = f"{parent}/_replaced/{name}"

    def exists(self) -> bool:
        return files.exists(self.spark, self._current())

    def read(self) -> DataFrame:
        return self._read([self._current()])

    def read_stream(self, **options: str) -> DataFrame:
        """Read the table as a stream. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""
        reader = self.spark.readStream.schema(self.read().schema).options(
            **files.UNLIMITED_FILE_AGE_OPTIONS | options
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def version(self) -> dict:
        """Return a token that changes on every write: the last overwrite's ID and each source's latest batch ID."""
        last_batches = {source: batch_id for source, batch_id, _ in self._batches()}
        return {
            "id": _manifest(self.spark, self._current()).get("id"),
            "last_batches": last_batches,
        }

    def built_from(self) -> Any:
        return _manifest(self.spark, self._current()).get("built_from")

    def added_since(self, version: dict | None) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if it is None or the table has since been overwritten."""
        if version is None or version["id"] != self.version()["id"]:
            return None
        last_ids = version["last_batches"]
        new_folders = [
            folder
            for source, batch_id, folder in self._batches()
            if batch_id > last_ids.get(source, -1)
        ]
        return self._read(new_folders) if new_folders else self.read().limit(0)

    def overwrite(self, df: DataFrame, built_from: Any = None) -> DataFrame:
        """Overwrite the data and schema and return the stored rows. Old data is archived under ``replaced_path``."""
        archive_id = 1 + max(
            map(int, files.list_names(self.spark, self.replaced_path)), default=0
        )
        _publish_folder(
            df,
            self.path,
            built_from,
            set_aside=f"{self.replaced_path}/{archive_id:09d}",
        )
        return self.spark.read.schema(df.schema).parquet(self.path)

    def append_batch(self, df: DataFrame, batch: int | str) -> DataFrame:
        """Append a micro-batch idempotently and return its stored rows."""
        if (current_path := self._current()) != self.path:
            files.rename(self.spark, current_path, self.path)
        folder = f"{self.path}/batch={batch}"
        if not files.exists(self.spark, folder):
            _publish_folder(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def before_batch(self, batch: int | str, schema: StructType) -> DataFrame:
        """Read the table excluding the current micro-batch, so a replay sees the same rows as the first attempt."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        stored_df = self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return stored_df.filter(
            ~F.col("_metadata.file_path").rlike(f"/batch={batch}/[^/]*$")
        )

    def _current(self) -> str:
        """Return the table's folder, or its latest archive if an overwrite was interrupted between its two renames."""
        archives = (
            []
            if files.exists(self.spark, self.path)
            else files.list_names(self.spark, self.replaced_path)
        )
        return f"{self.replaced_path}/{archives[-1]}" if archives else self.path

    def _batches(self) -> list[tuple[str, int, str]]:
        """Return ``(source, batch_id, folder)`` for every batch, sorted by source and batch ID."""
        root, batches = self._current(), []
        for name in files.list_names(self.spark, root, "batch=*"):
            source, _, batch_id = name.removeprefix("batch=").rpartition("-")
            batches.append((source, int(batch_id), f"{root}/{name}"))
        return sorted(batches)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        latest_folder_by_source = {
            source: folder for source, _, folder in self._batches()
        }
        return _read_folders(
            self.spark, folders, [self._current(), *latest_folder_by_source.values()]
        )


class KeyedTable:
    """A merge-on-read table with one row per key.

    Parquet cannot be updated in place, so every merge adds a versioned folder without modifying existing files; an
    interrupted merge has no effect. A merge writes only its changes, which are periodically compacted into a new
    snapshot that can be read with a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.current_folders())

    def current_folders(self) -> list[str]:
        """List the latest snapshot folder and later change folders. A retention policy may expire older folders."""
        names = files.list_names(self.spark, self.path, "[0-9]*")
        snapshot_index = max(
            (i for i, name in enumerate(names) if "snapshot" in name), default=0
        )
        return [f"{self.path}/{name}" for name in names[snapshot_index:]]

    def read(self) -> DataFrame:
        folders = self.current_folders()
        if not folders:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return self._resolve(folders)

    def version(self) -> int:
        """Return the number of committed writes."""
        return max(
            (
                int(name[:9])
                for name in files.list_names(self.spark, self.path, "[0-9]*")
            ),
            default=0,
        )

    def built_from(self) -> Any:
        folders = self.current_folders()
        return _manifest(self.spark, folders[-1]).get("built_from") if folders else None

    def buckets(self) -> BucketSpec | None:
        """Return the last overwrite's bucket spec, or None if it was not bucketed or a merge has run since."""
        folders = self.current_folders()
        bucket_config = (
            _manifest(self.spark, folders[-1]).get("buckets") if folders else None
        )
        return BucketSpec(**bucket_config) if bucket_config else None

    def read_buckets(self) -> DataFrame:
        """Read a bucketed table, including all bucket columns, so it can be joined without being shuffled."""
        (folder,) = self.current_folders()
        schema = StructType.fromJson(_manifest(self.spark, folder)["file_schema"])
        return self.buckets().read(self.spark, folder, schema)

    def overwrite(
        self, df: DataFrame, built_from: Any = None, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite the data and schema and return the stored rows. ``df`` must have one row per key."""
        _publish_folder(df, self._next_folder("snapshot"), built_from, buckets=buckets)
        return self.read()

    def merge(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        built_from: Any = None,
        check_keys: bool = True,
    ) -> None:
        """Upsert ``df``, replacing matched rows in full, and delete the keys in ``deleted``.

        Creates the table if it is missing. With ``check_keys``, null or duplicate keys are rejected before any write.
        """
        if check_keys:
            require_unique_keys(df, self.keys)
        self._add_version(df, deleted, built_from)

    def merge_batch(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Merge a micro-batch, which must have one row per key. A replayed batch is skipped."""
        if self.built_from() != {"batch": batch_id}:
            self._add_version(df, deleted, {"batch": batch_id})

    def _next_folder(self, kind: str) -> str:
        return f"{self.path}/{self.version() + 1:09d}-{kind}"

    def _add_version(
        self, df: DataFrame, deleted: DataFrame | None, built_from: Any
    ) -> None:
        folders = self.current_folders()
        changes = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(self.version() + 1))
        if not folders or len(folders) > CHANGES_PER_SNAPSHOT:
            _publish_folder(
                self._resolve(folders, changes) if folders else df,
                self._next_folder("snapshot"),
                built_from,
            )
        else:
            _publish_folder(changes, self._next_folder("changes"), built_from)

    def _resolve(
        self, folders: list[str], changes: DataFrame | None = None
    ) -> DataFrame:
        snapshot = _read_folders(self.spark, folders[:1], folders[:1])
        if folders[1:]:
            changelog = _read_folders(self.spark, folders[1:], folders[1:])
            changes = (
                changelog
                if changes is None
                else changelog.unionByName(changes, allowMissingColumns=True)
            )
            changes = get_latest_per_key(changes, self.keys, ["_version"])
        if changes is None:
            return snapshot
        unchanged_df = snapshot.join(changes, self.keys, "left_anti").select(
            snapshot.columns
        )
        upserts = changes.filter(~F.col("_deleted")).drop("_deleted", "_version")
        return unchanged_df.unionByName(upserts, allowMissingColumns=True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be optimized away."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
