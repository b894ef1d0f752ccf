"""Output tables with atomic commits, so a failed or retried job cannot corrupt them.

A table is a folder of numbered commits. Each is the plain Parquet output of one Spark write, renamed into place only
once complete. Readers see the latest ``full`` (replacement) or ``fold`` (compaction) commit plus any later ``part``
(append) commits, so nothing is ever overwritten or deleted::

    author_rows/00000001-full-/outcome=accepted/part-*.parquet
    author_rows/00000001-full-/outcome=quarantined/part-*.parquet
    author_rows/00000002-part-batch7/...

Empty marker files in ``_numbers`` and ``_labels`` index commits by number and label, so an append never lists the
table folder, however long its history. Concurrent writers are not supported.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import raise_error, regexp_extract, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from scholarloom.sources import files
from scholarloom.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)

# Compact a keyed table when readers would otherwise have to merge more than this many commits.
MAX_UNMERGED_COMMITS = 32

_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(full|fold|part)-([\w-]*)")
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"
_COMPACTED = "folded"

Merge = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A Parquet table with an optional quarantine for rejected rows.

    With a ``quarantine`` schema, rows with a non-null ``reason`` are quarantined. Accepted and quarantined rows are
    written in one pass and one commit, so they are always consistent.

    With a ``merge`` function, the table is keyed and uses merge-on-read: the function reduces any mix of old and new
    rows to one row per key. The cost of an append then scales with the size of the change rather than the table.
    """

    spark: SparkSession
    path: str
    schema: str
    quarantine: str | None = None
    merge: Merge | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def replace(self, df: DataFrame, label: str = "") -> Self:
        """Replace the table's contents with ``df``."""
        self._write(df, "full", label)
        return self

    def append(self, df: DataFrame, label: str = "") -> Self:
        """Append ``df`` unless this label is already committed. For a keyed table, pass at most one row per key."""
        if not self.has(label):
            if self.merge and len(self._live()) >= MAX_UNMERGED_COMMITS:
                self.compact()
            self._write(df, "part", label)
        return self

    def compact(self) -> Self:
        """Rewrite the table as one commit with the same content, retaining the labels of the compacted commits."""
        df = self.read()
        if self.quarantine:
            df = df.unionByName(self.quarantined(), allowMissingColumns=True)
        for commit in self._live():
            if commit.label and not self._was_folded(commit.label):
                files.write_text(
                    self.spark, f"{self.path}/_labels/{commit.label}/{_COMPACTED}"
                )
        self._write(df, "fold", "")
        return self

    def read(self, label: str | None = None) -> DataFrame:
        """Read the table's accepted rows, or only those of the latest commit with the given label."""
        commits = self._live() if label is None else self._labelled(label)[-1:]
        df = self._scan(commits, _ACCEPTED, self.schema)
        return (
            self.merge(df).select(df.columns) if self.merge and len(commits) > 1 else df
        )

    def unmerged(self) -> DataFrame:
        """Read a keyed table without merging row versions, for callers that only need to merge a subset."""
        return self._scan(self._live(), _ACCEPTED, self.schema)

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows with their rejection reasons."""
        return self._scan(self._live(), _QUARANTINED, self.quarantine)

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list(filter(self._is_finished, self._attempts()))[::-1]

    def latest(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(filter(self._is_finished, self._attempts()), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label. Always false for the empty label."""
        return bool(label and (self._labelled(label) or self._was_folded(label)))

    def expired(self) -> list[str]:
        """List the folders that new readers no longer need. Deletion is left to the operator's retention policy."""
        live_numbers = {commit.number for commit in self._live()}
        superseded = (
            c
            for c in self._attempts()
            if c.number < max(live_numbers, default=0) and c.number not in live_numbers
        )
        folders = (
            folder
            for commit in superseded
            for folder in (commit.folder, self._draft(commit.number))
        )
        return sorted(folder for folder in folders if files.exists(self.spark, folder))

    def follow(self, reader: DataStreamReader, state_folder: str) -> DataFrame:
        """Stream the table's current snapshot, followed by any later appends.

        ``state_folder`` stores the stream's starting commit. A stream cannot retract rows, so it fails if the table
        is later replaced. Expired commits must be retained until every stream has read them.
        """
        if not files.list_folder(self.spark, state_folder):
            files.write_text(self.spark, f"{state_folder}/{self._live()[0].number}")
        start_number = int(files.list_folder(self.spark, state_folder)[0])
        incomplete_attempts = (
            attempt for attempt in self._attempts() if not self._is_finished(attempt)
        )
        corrupt_numbers = [
            attempt.number
            for attempt in incomplete_attempts
            if files.exists(self.spark, attempt.folder)
        ]

        path_pattern = (
            rf"/{_COMMIT_NAME_PATTERN.pattern}/(?:outcome={_ACCEPTED}/)?[^/]+$"
        )
        number, kind = (
            regexp_extract("_metadata.file_path", path_pattern, group)
            for group in (1, 2)
        )
        number = number.cast("int")
        commit_filter = (
            when(
                (number <= start_number) | number.isin(corrupt_numbers),
                number == start_number,
            )
            .when(
                kind == "full",
                raise_error(
                    f"{self.path} was rebuilt; stream it again, to a new output"
                ),
            )
            .otherwise(kind == "part")
        )
        accepted_glob = f"{self.path}/[0-9]*/{{outcome={_ACCEPTED}/part-*,part-*}}"
        return reader.schema(self.schema).parquet(accepted_glob).filter(commit_filter)

    def report(self, counts: dict[str, int]) -> None:
        """Log a job's counts and write them to ``_report.json`` in the latest commit."""
        log.info("%s: %s", self.path, counts)
        files.write_text(
            self.spark, f"{self.latest().folder}/_report.json", json.dumps(counts)
        )

    def _attempt_count(self) -> int:
        """Count write attempts by exponential search, which relies on attempt numbers having no gaps."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/_numbers/{number}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _attempts(self) -> Iterator[Commit]:
        """Lazily yield write attempts, newest first."""
        for number in range(self._attempt_count(), 0, -1):
            yield from self._noted_in(f"_numbers/{number}")

    def _noted_in(self, index: str) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                files.list_folder(self.spark, f"{self.path}/{index}"),
            ),
        )
        return [
            Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _draft(self, number: int) -> str:
        return f"{self.path}/_drafts/{number}"

    def _is_finished(self, attempt: Commit) -> bool:
        return files.exists(self.spark, f"{attempt.folder}/_SUCCESS")

    def _labelled(self, label: str) -> list[Commit]:
        return list(filter(self._is_finished, self._noted_in(f"_labels/{label}")))

    def _was_folded(self, label: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_labels/{label}/{_COMPACTED}")

    def _live(self) -> list[Commit]:
        live_commits = []
        for commit in filter(self._is_finished, self._attempts()):
            live_commits.append(commit)
            if commit.kind != "part":
                break
        return live_commits[::-1]

    def _scan(self, commits: list[Commit], outcome: str, schema: str) -> DataFrame:
        folders = []
        for commit in commits:
            if files.exists(self.spark, f"{commit.folder}/outcome={outcome}"):
                folders.append(f"{commit.folder}/outcome={outcome}")
            elif outcome == _ACCEPTED and not files.exists(
                self.spark, f"{commit.folder}/outcome={_QUARANTINED}"
            ):
                folders.append(commit.folder)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        number = self._attempt_count() + 1
        name = f"{number:08d}-{kind}-{label}"
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, hyphens and underscores: {label!r}"
            )
        files.write_text(self.spark, f"{self.path}/_numbers/{number}/{name}")
        if label:
            files.write_text(self.spark, f"{self.path}/_labels/{label}/{name}")
        self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(self._draft(number))
        files.rename(self.spark, self._draft(number), f"{self.path}/{name}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        accepted_exprs = _build_cast_expressions(self.schema)
        if not self.quarantine or "reason" not in df.columns:
            return df.selectExpr(
                *(f"{expr} AS `{name}`" for name, expr in accepted_exprs.items())
            ).write
        quarantine_exprs = {
            name: expr
            for name, expr in _build_cast_expressions(self.quarantine).items()
            if name in df.columns
        }
        accepted_exprs["outcome"], quarantine_exprs["outcome"] = (
            f"'{_ACCEPTED}'",
            f"'{_QUARANTINED}'",
        )
        select_exprs = (
            f"IF(reason IS NULL, {accepted_exprs.get(name, 'NULL')}, {quarantine_exprs.get(name, 'NULL')}) AS `{name}`"
            for name in accepted_exprs | quarantine_exprs
        )
        return df.selectExpr(*select_exprs).write.partitionBy("outcome")


def _build_cast_expressions(schema: str) -> dict[str, str]:
    """Map each column to a SQL expression that casts it to its declared type and enforces any NOT NULL constraint."""

    def build_cast(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        return (
            expr
            if field.nullable
            else f"coalesce({expr}, raise_error('{field.name} must not be null'))"
        )

    return {field.name: build_cast(field) for field in StructType.fromDDL(schema)}


class Output:
    """The root folder for a job's output tables. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def table(
        self,
        name: str,
        schema: str,
        quarantine: str | None = None,
        merge: Merge | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, quarantine, merge)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a plain table's contents with ``df`` and read the result back."""
        return self.table(name, df.schema.toNullable().toDDL()).replace(df).read()
