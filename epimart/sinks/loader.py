"""Load a feed into its target table, with audit counts covering every input line."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epimart.functions.names import quoted
from epimart.operators.aggregates import sum_columns
from epimart.schemas import COUNT, DATE, TEXT, schema_of
from epimart.sinks.tables import ensure_table, retain_labels, written_by_outcome
from epimart.sources.feeds import Feed
from epimart.sources.inputs import read_loadable_lines
from epimart.sources.lines import (
    LOADED,
    REJECTED,
    audit_by_file,
    join_by_file,
    parse_lines,
    with_outcome,
)
from epimart.sources.stage import Stage
from epimart.storage.export import Export
from epimart.storage.table import Table
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = schema_of(
    feed=TEXT,
    file_path=TEXT,
    file_date=DATE,
    line_no=COUNT,
    line_text=TEXT,
    reason=TEXT,
)
# Run types. A replay's quarantine and audit records supersede those of all earlier runs.
_RELOAD = "reload"
_APPEND = "batch"
_REPLAY = "replay"


class FeedLoader:
    """Load a feed into the target table ``name`` and quarantine and audit tables of the same name.

    The target is created if it does not exist; otherwise its schema is validated. ``schema``
    defaults to the feed's schema, and may omit columns or add ``file_path``, ``report_date`` and
    ``load_run``. If ``copy_to`` is set, appended rows are also written to that export.

    Lines are parsed once and written once, partitioned by outcome. The partition folders are then
    moved into the target and quarantine tables. Audit counts are computed from the written files.

    Each run has a sequential ID and is committed only once the target commit, which comes last,
    succeeds. Otherwise, the next run reuses the ID and overwrites the partial output. The audit
    records of committed runs track which files are loaded, so a failure at any point causes no
    data loss or duplicates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        name: str,
        schema: StructType | None = None,
        copy_to: Export | None = None,
    ):
        self.feed = feed
        self.schema = schema or feed.schema
        self.target = warehouse.loaded(name)
        self.quarantine = warehouse.quarantine(name)
        self.audit = warehouse.audit(name)
        self.stage = Stage(warehouse.stages / name)
        self.copy_to = copy_to
        ensure_table(self.target, self.schema)

    def reload(self, lines: DataFrame, staged: bool = False) -> DataFrame:
        """Overwrite the target with the accepted lines and return it.

        With ``staged``, reset the stage, land the files in it and read them from there.
        """
        self._store(self._parse(lines, staged), _RELOAD, self._next_run())
        return self.target.read()

    def loaded_files(self) -> DataFrame | None:
        """Return the ``file_path`` of every loaded file, or None before the first run."""
        version = self.target.current()
        if version.last_batch is None:
            return None
        return self.audit.read(labels=version.folders).select("file_path")

    def new_lines(self, data_dir: str) -> DataFrame:
        """Read the feed's lines from ``data_dir`` without opening files that are already loaded."""
        return read_loadable_lines(
            self.target.path.spark, data_dir, self.feed.name, self.loaded_files()
        )

    def append_from(self, data_dir: str, staged: bool = False) -> DataFrame:
        """Append new files from ``data_dir``, identified by path, and return the target."""
        return self._append_any(self.new_lines(data_dir), staged)

    def append_new_files(self, lines: DataFrame, staged: bool = False) -> DataFrame:
        """Append new files like ``append_from``, but from a DataFrame of lines."""
        if (loaded_paths := self.loaded_files()) is not None:
            lines = join_by_file(lines, loaded_paths, "left_anti")
        return self._append_any(lines, staged)

    def append(self, lines: DataFrame, run_id: int) -> None:
        """Append lines under a run or micro-batch ID. Reusing an ID replaces its rows."""
        self._store(parse_lines(lines, self.feed), _APPEND, run_id)

    def replay(self, lenient_feed: Feed) -> DataFrame:
        """Move quarantined lines that ``lenient_feed`` accepts to the target and update the audit.

        Returns all previously quarantined lines, parsed with the more lenient format.
        """
        if lenient_feed.csv_format.header_names:
            raise ValueError(
                "a quarantined line is kept without the header of its file"
            )
        self._drop_stale_records()
        rejected = self.quarantine.read()
        audit = self.audit.read()
        file_keys = audit.columns[:2]
        count_cols = audit.columns[2:]
        reversals = audit_by_file(rejected.withColumnRenamed("reason", "verdict"))
        reversals = reversals.withColumns(
            {column: -col(column) for column in count_cols}
        )

        def merge_audit(replay_audit: DataFrame) -> DataFrame:
            return (
                audit.union(reversals)
                .union(replay_audit)
                .groupBy(*file_keys)
                .agg(*sum_columns(*count_cols))
            )

        parsed = parse_lines(rejected.drop("reason"), lenient_feed)
        self._store(parsed, _REPLAY, self._next_run(), merge_audit)
        return parsed

    def _next_run(self) -> int:
        return (self.target.current().last_batch or 0) + 1

    def _append_any(self, lines: DataFrame, staged: bool) -> DataFrame:
        if (run_id := self._next_run()) > 1 and lines.isEmpty():
            log.info("%s has no new files", self.target.path)
        else:
            self._store(self._parse(lines, staged), _APPEND, run_id)
        return self.target.read()

    def _parse(self, lines: DataFrame, staged: bool) -> DataFrame:
        if not staged:
            return parse_lines(lines, self.feed)
        self.stage.reset()
        self.stage.land(lines)
        return parse_lines(self.stage.read(), self.feed, headers=lines)

    def _store(
        self,
        parsed: DataFrame,
        run_type: str,
        run_id: int,
        transform_audit: Callable[[DataFrame], DataFrame] = lambda audit: audit,
    ) -> None:
        label = f"{run_type}-{run_id}"
        with written_by_outcome(
            self._to_write(parsed, run_id), self.target.path
        ) as partitions:
            audit = transform_audit(audit_by_file(partitions.rows))
            audit_folder = self.audit.write(audit)
            quarantine_folder = self.quarantine.adopt(partitions.folder(REJECTED))
            target_folder = self.target.adopt(partitions.folder(LOADED))
        _commit_folder(self.quarantine, REJECTED_LINES, label, quarantine_folder)
        _commit_folder(self.audit, audit.schema, label, audit_folder)
        if self.copy_to:
            self.copy_to.add_run(
                self.target.read_folder(target_folder, self.schema), run_id
            )
        base = self.target.current()
        retained_folders = {} if run_type == _RELOAD else base.folders
        self.target.commit(
            base, base.schema, {**retained_folders, label: target_folder}, run_id
        )
        self._drop_stale_records()
        log.info(
            "%s has run %d; its line counts are in %s",
            self.target.path,
            run_id,
            self.audit.path,
        )

    def _to_write(self, parsed: DataFrame, run_id: int) -> DataFrame:
        lineage_cols = {"report_date": col("file_date"), "load_run": lit(run_id)}
        columns = dict.fromkeys(
            [*self.schema.names, *REJECTED_LINES.names, "verdict", "outcome"]
        )
        return (
            with_outcome(parsed)
            .withColumns(lineage_cols)
            .selectExpr(*map(quoted, columns))
        )

    def _drop_stale_records(self) -> None:
        """Keep only quarantine and audit records of committed runs, from the last replay onward."""
        run_labels = list(self.target.current().folders)
        start = max(
            (i for i, label in enumerate(run_labels) if label.startswith(_REPLAY)),
            default=0,
        )
        for table in (self.quarantine, self.audit):
            retain_labels(table, set(run_labels[start:]))


def _commit_folder(table: Table, schema: StructType, label: str, folder: str) -> None:
    base = table.newest()
    table.commit(base, schema, {**(base.folders if base else {}), label: folder})
