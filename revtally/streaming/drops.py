"""Incremental, exactly-once ingestion of lines from delivered files."""

from functools import partial

from pyspark.sql import DataFrame

from revtally.functions.membership import is_in
from revtally.session import run_concurrently
from revtally.sources.exports import Exports
from revtally.sources.layouts import LAYOUTS, Layout
from revtally.sources.loading import SourceTable
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import PartitionedTable
from revtally.streaming.runner import run_available_now, foreach_batch_sink


class StreamingSourceTable(SourceTable):
    """A source table loaded by a stream, with a separate log partition per micro-batch."""

    def __init__(self, outputs: JobOutputs, layout: Layout):
        super().__init__(outputs, layout, area="drops")

    def _log_of(self, batch_id: int | None) -> str:
        return (
            f"{super()._log_of(batch_id)}/batch={-1 if batch_id is None else batch_id}"
        )


def load_sources_incrementally(
    exports: Exports, outputs: JobOutputs
) -> list[SourceTable]:
    """Append new lines to one table per source, and return the tables.

    Lines from superseded files are skipped, and any loaded by earlier runs are deleted. If a file's
    first lines arrive before it is registered, they and all its later lines are buffered in a
    pending table, then loaded at the end of the first run in which the file is registered.
    """
    registered_ids = exports.listed_ids()
    current_files = exports.current_files()
    tables = [StreamingSourceTable(outputs, layout) for layout in LAYOUTS]
    pending_table = PartitionedTable(
        outputs.tables / "waiting_lines", exports.lines.schema, "file_id"
    )
    for table in tables:
        table.remove(table.files().keys() - current_files[table.layout.name].keys())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not pending_table.has_batch(batch_id):
            staged = pending_table.stage(
                batch_df.filter(
                    ~is_in("file_id", registered_ids - pending_table.partitions())
                )
            )
            pending_table.publish(staged, batch_id=batch_id)
        batch_exports = Exports(exports.register, batch_df)
        batch_file_ids = batch_exports.file_sizes(
            registered_ids - pending_table.partitions()
        ).keys()
        load_tasks = [
            partial(table.load, batch_exports, file_ids, batch_id=batch_id)
            for table in tables
            if (file_ids := batch_file_ids & current_files[table.layout.name])
            and not table.has_batch(batch_id)
        ]
        run_concurrently(outputs.spark, *load_tasks)

    run_available_now(outputs, drops=foreach_batch_sink(exports.lines, process_batch))

    if ready_ids := pending_table.partitions() & registered_ids:
        ready_exports = Exports(exports.register, pending_table.read(ready_ids))
        for table in tables:
            if file_ids := ready_ids & current_files[table.layout.name].keys():
                table.load(ready_exports, file_ids, clear=file_ids)
        pending_table.clear(ready_ids)
    return tables
