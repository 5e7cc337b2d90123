"""Versioned Parquet tables with atomic commits, so readers never see missing, partial or duplicated data.

Every write goes to a new ``data-*`` directory and then commits a numbered ``version-*.json`` manifest that lists
the active directories. A job that fails midway commits no version, so the table is unchanged. Nothing is
overwritten or deleted: running readers keep their snapshot, and ``unused_folders`` lists what can be expired.
Large tables are partitioned, and a change rewrites only the affected partitions.
A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Container, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    month,
    shiftright,
    when,
    year,
)
from pyspark.sql.types import StructType

from tallyhouse.runtime import (
    PARTITION_IDS,
    SORTED_SPLIT_BYTES,
    limit,
    shuffle_partitions,
    small_splits,
)
from tallyhouse.sources.files import Folder

# The column that records which validation rule a quarantined row violated.
BROKEN_RULE = "broken_rule"

_PARTITION = "part"

# Every change rewrites whole partitions and retains the old ones, so compression ratio matters more than speed.
_CODEC = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the month of a date ``column`` or, if ``id_bits`` is set, by ranges of ``2**id_bits`` ids."""

    column: str
    id_bits: int | None = None

    @classmethod
    def by_id_range(cls, df: DataFrame, column: str) -> "Partitioning":
        """Choose id ranges at least ``PARTITION_IDS`` wide, widened if they would outnumber the shuffle partitions."""
        min_id, max_id = df.agg(F.min(column), F.max(column)).first()
        ids_per_task = ((max_id or 0) - (min_id or 0)) // shuffle_partitions(
            df.sparkSession
        )
        return cls(
            column,
            min(
                (
                    max(ids_per_task, limit(df.sparkSession, PARTITION_IDS)) - 1
                ).bit_length(),
                63,
            ),
        )

    def of_rows(self) -> Column:
        """Return each row's partition number. The partition column must not be null."""
        return self.of(col(self.column))

    def of(self, value: Column) -> Column:
        """Return the partition number for a value of the partition column."""
        if self.id_bits is None:
            return year(value) * 100 + month(value)
        return shiftright(value.cast("bigint"), self.id_bits)


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    parts: list[str]
    partitioning: dict | None = None
    quarantine: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    last_write: str = ""


class StoredTable:
    """A snapshot of table ``name`` under ``folder``, as of when it was opened or last written through this object."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._folder = Folder(spark, f"{str(folder).rstrip('/')}/{name}")
        latest_manifest = self._folder.last_name("version-*.json")
        self._version = (
            _Version(**json.loads(self._folder.read_text(latest_manifest)))
            if latest_manifest
            else None
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._version is not None

    @property
    def notes(self) -> dict:
        """The latest commit's metadata. Jobs use it to detect work that is already done."""
        return self._version.notes if self._version else {}

    @property
    def partitioning(self) -> Partitioning | None:
        """The table's partitioning, if any. An unpartitioned table has the single partition 0."""
        return (
            Partitioning(**self._version.partitioning)
            if self._version and self._version.partitioning
            else None
        )

    @property
    def folders(self) -> list[str]:
        """The current version's Parquet directories, oldest first."""
        return [f"{self.path}/{part}" for part in self._current.parts]

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given ``partitions``."""
        return self._scan(
            [
                part
                for part in self._current.parts
                if partitions is None or _partition_number(part) in partitions
            ]
        )

    def read_between(
        self, column: str, lower: date | int, upper: date | int
    ) -> DataFrame:
        """Read rows with ``column`` in an inclusive range, pruning partitions if it is the partition column."""
        spec, partitions = self.partitioning, None
        if spec and spec.column == column:
            # Apply the writer's partition expression to the bounds. Evaluating it on a literal row starts no Spark job.
            ((first, last),) = (
                self._spark.sql("VALUES (0)")
                .select(spec.of(lit(lower)), spec.of(lit(upper)))
                .collect()
            )
            partitions = range(first, last + 1)
        return self.read(partitions).filter(col(column).between(lower, upper))

    def read_last_write(self) -> DataFrame:
        """Read only the directories created by the latest write."""
        return self._scan(
            [
                part
                for part in self._current.parts
                if part.startswith(self._current.last_write)
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partition numbers that the rows of ``df`` map to."""
        partition_expr = self.partitioning.of_rows() if self.partitioning else lit(0)
        return {number for (number,) in df.select(partition_expr).distinct().collect()}

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined by ``replace_checked``, each with the rule that it violated."""
        version = self._current
        return self._scan(
            version.quarantine,
            StructType.fromJson(version.schema).add(BROKEN_RULE, "string"),
        )

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, which can be expired once no job is using them."""
        referenced = {*self._current.parts, *self._current.quarantine}
        active_dirs, unused = {part.split("/")[0] for part in referenced}, []
        for data_dir in self._folder.names("data-*"):
            if data_dir not in active_dirs:
                unused.append(data_dir)
            elif data_dir not in referenced:
                unused += [
                    *self._partitions_in(data_dir),
                    *self._partitions_in(f"{data_dir}/quarantined=0"),
                ]
        return [f"{self.path}/{name}" for name in unused if name not in referenced]

    def replace(
        self,
        df: DataFrame,
        *,
        partitioning: Partitioning | None = None,
        partition_by: Sequence[str] = (),
        **notes,
    ) -> "StoredTable":
        """Overwrite the table with ``df``. ``partition_by`` writes Hive-style partitions for readers outside Spark."""
        data_dir, parts = self._write(df, partitioning, partition_by)
        return self._commit(
            df.schema, parts, partitioning, notes=notes, last_write=data_dir
        )

    def replace_checked(
        self,
        df: DataFrame,
        *,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ) -> "StoredTable":
        """Overwrite the table with the rows whose ``broken_rule`` is null and quarantine the rest, in one pass."""
        partition_cols = {"quarantined": isnotnull(BROKEN_RULE).cast("int")}
        if partitioning:
            partition_cols[_PARTITION] = when(
                isnull(BROKEN_RULE), partitioning.of_rows()
            ).otherwise(0)
        data_dir, _ = self._write(
            df.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, *sort_by
            ),
            None,
            list(partition_cols),
        )
        valid_parts, quarantined_parts = (
            (
                self._partitions_in(name)
                if partitioning
                else [name] * self._folder.has(name)
            )
            for name in (f"{data_dir}/quarantined=0", f"{data_dir}/quarantined=1")
        )
        schema = StructType(
            [column for column in df.schema if column.name != BROKEN_RULE]
        )
        return self._commit(
            schema,
            valid_parts,
            partitioning,
            quarantine=quarantined_parts,
            last_write=data_dir,
        )

    def rewrite(
        self, partitions: Container[int], df: DataFrame, **notes
    ) -> "StoredTable":
        """Replace the given ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        version = self._current
        schema = StructType.fromJson(version.schema)
        data_dir, parts = self._write(df.select(schema.names), self.partitioning)
        parts = [
            *(
                part
                for part in version.parts
                if _partition_number(part) not in partitions
            ),
            *parts,
        ]
        version_fields = {
            "quarantine": version.quarantine,
            "notes": notes,
            "last_write": data_dir,
        }
        return self._commit(schema, parts, self.partitioning, **version_fields)

    def append(self, df: DataFrame, **notes) -> "StoredTable":
        """Append ``df`` to the table without rewriting existing files."""
        return self.rewrite((), df, **notes)

    @property
    def _current(self) -> _Version:
        if self._version is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._version

    def _scan(
        self, parts: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(self._current.schema)
        df = self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )
        return df if df.columns == schema.names else df.select(schema.names)

    def _write(
        self,
        df: DataFrame,
        partitioning: Partitioning | None,
        partition_by: Sequence[str] = (),
    ) -> tuple[str, list[str]]:
        """Write ``df`` to a new data directory, and return its name and the relative paths to commit."""
        data_dir = f"data-{uuid.uuid4().hex}"
        if partitioning:
            df = df.withColumn(_PARTITION, partitioning.of_rows())
            partition_by = [_PARTITION]
        # Tasks sort by output partition and read whole row groups, so row groups must fit a later rewrite's splits.
        writer = df.write.option(
            "parquet.block.size", limit(df.sparkSession, SORTED_SPLIT_BYTES) // 2
        )
        with small_splits(df.sparkSession) if partition_by else nullcontext():
            writer.parquet(
                f"{self.path}/{data_dir}",
                partitionBy=list(partition_by) or None,
                compression=_CODEC,
            )
        return data_dir, self._partitions_in(data_dir) if partitioning else [data_dir]

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._folder.names(f"{folder}/{_PARTITION}=*")
        ]

    def _commit(
        self,
        schema: StructType,
        parts: list[str],
        partitioning: Partitioning | None,
        **version_fields,
    ) -> "StoredTable":
        number = self._version.number + 1 if self._version else 1
        version = _Version(
            number,
            schema.jsonValue(),
            parts,
            partitioning and asdict(partitioning),
            **version_fields,
        )
        self._folder.create_text(
            f"version-{number:010}.json", json.dumps(asdict(version))
        )
        self._version = version
        return self


def _partition_number(part: str) -> int:
    return int(part.partition(f"/{_PARTITION}=")[2] or 0)
