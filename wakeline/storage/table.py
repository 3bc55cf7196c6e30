"""Table storage that validates every write against a declared schema."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wakeline.concurrency import run_concurrently
from wakeline.storage.files import Location
from wakeline.storage.staging import Change

DEFAULT_FORMAT = "parquet"

# Formats stored as plain directories of files. Others track their own schema and handle atomic overwrites.
PLAIN_FORMATS = ("parquet", "orc")

# Write options that suppress `_SUCCESS`, so partition directories contain only data files.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Distributes rows across tasks before a partitioned write. Each task writes one file per partition.
Layout = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class SchemaMismatchError(ValueError):
    """Raised when data does not match the table schema. `columns` lists the mismatched columns."""

    def __init__(self, path: str, mismatches: dict[str, str]):
        self.columns = sorted(mismatches)
        details = "; ".join(f"{name} {mismatches[name]}" for name in self.columns)
        super().__init__(f"Rows do not fit the table {path}: {details}")


def find_schema_mismatches(actual: StructType, expected: StructType) -> dict[str, str]:
    """Return an error message for each column that is missing, undeclared, duplicated or of the wrong type."""
    mismatches = {
        name: "is missing" for name in expected.names if name not in actual.names
    }
    for field in actual:
        if field.name not in expected.names:
            mismatches[field.name] = "is not declared"
        elif actual.names.count(field.name) > 1:
            mismatches[field.name] = "is repeated"
        elif field.dataType != (expected_type := expected[field.name].dataType):
            mismatches[field.name] = (
                f"is {field.dataType.simpleString()}, not {expected_type.simpleString()}"
            )
    return mismatches


def keep_layout(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, avoiding a shuffle when they are already clustered by partition."""
    return rows


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Return the distinct values of a partition column, formatted as in the partition directory names.

    Values are collected as strings because a faulty clock can produce a date outside Python's range.
    """
    values_df = rows.select(column).distinct().select(col(column).cast("string"))
    return sorted(value for (value,) in values_df.collect())


@dataclass(frozen=True)
class Table:
    """A table at `path`, optionally partitioned by a date or integer column and subpartitioned by another.

    Supports one writer at a time. After a failed overwrite, readers see all of the old rows, or all
    of the new ones if they were fully written (see `staging`).
    """

    spark: SparkSession
    path: str
    schema: StructType
    table_format: str = DEFAULT_FORMAT
    partition_by: str | None = None
    subpartition_by: str | None = None

    def exists(self) -> bool:
        """Return whether a write has been committed, ignoring temporary files from failed writes."""
        return any(name != "_temporary" for name in self._folder.iter_names()) or bool(
            self._unfinished()
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted lexicographically."""
        if not self._is_plain:
            return get_partition_values(self.read_partitions(None), self.partition_by)
        change = self._unfinished()
        if change is None:
            return self._partitions_in(self._folder)
        candidates = {
            *self._partitions_in(change.root_for()),
            *self._partitions_in(change.rows),
        }
        return sorted(
            value for value in candidates if change.root_for(self._folder_name(value))
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        if not self.exists():
            raise MissingTableError(f"No table at {self.path}")
        return self._load(self._sources(None))

    def read_checked(self) -> DataFrame:
        """Read another job's table and validate its schema. Extra columns are allowed; missing ones are not.

        Reading with the declared schema would silently fill a missing column with nulls.
        """
        if not self.exists():
            raise MissingTableError(f"No table at {self.path}")
        dfs = []
        for root, locations in self._sources(None).items():
            # An empty partitioned table has no data files to infer a schema from.
            if any(not name.startswith("_") for name in locations[0].iter_names()):
                dfs.append(self._open(root, locations, schema=None))
                projected_schema = StructType(
                    [
                        field
                        for field in dfs[-1].schema
                        if field.name in self.schema.names
                    ]
                )
                if mismatches := find_schema_mismatches(projected_schema, self.schema):
                    raise SchemaMismatchError(self.path, mismatches)
        return self._united(dfs)

    def read_partitions(self, partitions: Collection[str] | None) -> DataFrame:
        """Read `partitions`, or all rows if `None`. Return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return self._no_rows()
        if partitions is None:
            return self.read()
        if not self._is_plain:
            return self.read().filter(col(self.partition_by).isin(list(partitions)))
        # With a filter, Spark would list every file in the table before pruning partitions.
        return self._load(self._sources(map(self._folder_name, partitions)))

    def read_for_update(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Recover any interrupted change, then read the partitions to be updated."""
        self.recover()
        return self.read_partitions(partitions)

    def read_subpartitions_for_update(self, values: Collection[str]) -> DataFrame:
        """Recover any interrupted change, then read these subpartitions of all partitions, listing only their files."""
        self.recover()
        if not self._is_plain:
            return self.read_partitions(None).filter(
                col(self.subpartition_by).isin(list(values))
            )
        pattern = (
            self._folder
            / self._folder_name("*")
            / f"{self.subpartition_by}={{{','.join(values)}}}"
        )
        return self._load(
            {self.path: [pattern]} if values and pattern.matches_anything() else {}
        )

    def read_file_groups(
        self, partition: str, file_groups: Iterable[Collection[str]]
    ) -> DataFrame:
        """Read the given files from a partition of a plain-format table, using one task per file group."""
        partition_dir = self._folder / self._folder_name(partition)
        dfs = [
            self._open(
                self.path, [partition_dir / name for name in names], self.schema
            ).coalesce(1)
            for names in file_groups
        ]
        # Without the empty DataFrame, Spark would run a union of single-partition inputs as one task.
        return self._united([*dfs, self._no_rows()])

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the whole table."""
        writer = self._writer(rows, layout)
        if not self._is_plain:
            writer.save(self.path, mode="overwrite", partitionOverwriteMode="static")
            return
        with Change.begin(self._folder) as change:
            writer.save(change.rows.uri)
            change.commit()

    def overwrite_partitions(
        self, rows: DataFrame, layout: Layout | None = None
    ) -> list[str]:
        """Overwrite the partitions present in `rows` (dynamic partition overwrite) and return their values."""
        if not self._is_plain:
            partitions = get_partition_values(rows, self.partition_by)
            self.rewrite(rows, partitions, layout)
            return partitions
        return self._replace_partitions(self._writer(rows, layout), None)

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(rows).save(self.path, mode="append")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in `updates_df` with `merge_fn(existing_df, updates_df)`."""
        affected_partitions = (
            get_partition_values(updates_df, self.partition_by)
            if self.partition_by
            else None
        )
        self.rewrite(
            merge_fn(self.read_for_update(affected_partitions), updates_df),
            affected_partitions,
        )

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite exactly `partitions` (the whole table if `None`), dropping those absent from `rows`."""
        if partitions is None:
            self.overwrite(rows, layout)
        elif self._is_plain:
            self._replace_partitions(self._writer(rows, layout), partitions)
        else:
            condition = (
                " OR ".join(f"{self.partition_by} = '{value}'" for value in partitions)
                or "false"
            )
            self._writer(rows, layout).save(
                self.path, mode="overwrite", replaceWhere=condition
            )

    def rewrite_each(
        self, build_partition: Callable[[str], DataFrame], partitions: Collection[str]
    ) -> None:
        """Overwrite each of `partitions` with `build_partition(partition)` in one commit, one file per task.

        Only for plain-format tables without subpartitions. A separate job writes each partition directly to
        its directory, avoiding the sort that a partitioned write applies to all rows.
        """

        def write_partition(partition: str, root: Location) -> None:
            partition_df = self._checked(build_partition(partition)).drop(
                self.partition_by
            )
            partition_df.write.save(
                (root / self._folder_name(partition)).uri,
                self.table_format,
                **_NO_SUCCESS_MARKER,
            )

        self.recover()
        with Change.begin(self._folder) as change:
            run_concurrently(
                self.spark,
                [
                    partial(write_partition, partition, change.rows)
                    for partition in partitions
                ],
            )
            change.commit([self._folder_name(partition) for partition in partitions])

    def recover(self) -> None:
        """Complete a committed change that was interrupted while its directories were being moved."""
        if change := self._unfinished():
            change.finish()

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _is_plain(self) -> bool:
        return self.table_format in PLAIN_FORMATS

    def _unfinished(self) -> Change | None:
        return Change.unfinished(self._folder)

    def _folder_name(self, partition: str) -> str:
        return f"{self.partition_by}={partition}"

    def _partitions_in(self, directory: Location) -> list[str]:
        prefix = self._folder_name("")
        return [
            name.removeprefix(prefix)
            for name in directory.names()
            if name.startswith(prefix)
        ]

    def _sources(self, subdirs: Iterable[str] | None) -> dict[str, list[Location]]:
        """Resolve the current locations of `subdirs` (all data if `None`), grouped by base path."""
        change = self._unfinished()
        if subdirs is None:
            if change is None or change.extent()[0] is None:
                root = change.root_for() if change else self._folder
                return {root.uri: [root]}
            subdirs = {
                name
                for name in self._folder.names() + change.rows.names()
                if not name.startswith("_")
            }
        sources = {}
        for name in subdirs:
            root = change.root_for(name) if change else self._folder
            if root and (root / name).exists():
                sources.setdefault(root.uri, []).append(root / name)
        return sources

    def _open(
        self, root: str, locations: list[Location], schema: StructType | None
    ) -> DataFrame:
        if not self._is_plain:
            return self.spark.read.load(root, self.table_format)
        return self.spark.read.load(
            [location.uri for location in locations],
            self.table_format,
            schema,
            basePath=root,
        )

    def _load(self, sources: dict[str, list[Location]]) -> DataFrame:
        return self._united(
            [
                self._open(root, locations, self.schema)
                for root, locations in sources.items()
            ]
        )

    def _united(self, dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [df.select(self.schema.names) for df in dfs] or [self._no_rows()],
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).drop("id").to(self.schema)

    def _replace_partitions(
        self, writer: DataFrameWriter, partitions: Collection[str] | None
    ) -> list[str]:
        with Change.begin(self._folder) as change:
            writer.save(change.rows.uri)
            written = self._partitions_in(change.rows)
            expected = set(written if partitions is None else partitions)
            if unexpected := set(written) - expected:
                raise ValueError(
                    f"Rows for {self.path} fall outside the partitions to rewrite: {unexpected}"
                )
            change.commit(
                *(
                    [self._folder_name(value) for value in values]
                    for values in (written, expected - set(written))
                )
            )
        return written

    def _checked(self, rows: DataFrame) -> DataFrame:
        if mismatches := find_schema_mismatches(rows.schema, self.schema):
            raise SchemaMismatchError(self.path, mismatches)
        return rows.select(self.schema.names)

    def _writer(self, rows: DataFrame, layout: Layout | None = None) -> DataFrameWriter:
        """Validate the schema, recover any interrupted change, and return a writer with the layout applied."""
        rows = self._checked(rows)
        self.recover()
        partition_cols = [
            name for name in (self.partition_by, self.subpartition_by) if name
        ]
        if not partition_cols:
            return rows.write.format(self.table_format)
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        output_df = layout(rows) if layout else rows.hint("rebalance", *partition_cols)
        return output_df.write.format(self.table_format).partitionBy(partition_cols)
