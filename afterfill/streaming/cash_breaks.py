"""Streaming job that updates the open unwind breaks as broker reports arrive or are re-sent."""

from datetime import date

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.functions.sql import is_in
from afterfill.operators.cash.brokers import UNWIND_KINDS
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.frames import with_columns, project, union_by_name
from afterfill.operators.relational.lookups import (
    broadcast_if_small,
    semi_join,
    anti_join,
)
from afterfill.plans.cash import CashPlan
from afterfill.sinks.tables import Table
from afterfill.sources.archive import FOLDER_KEY, get_latest_reports, scan_archive
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import filter_data_rows, read_reports
from afterfill.streaming.base import StreamJob, union_with_stored
from afterfill.workspace import run_concurrently, materialize

_SETTLEMENT_DAY_KEY = ("fund", "prime", "settle_date")


class CashBreaksJob(StreamJob):
    """Maintains the open breaks. A newer report version replaces the stored lines; an older one has no effect.

    The state is a manifest of the files seen and the lines of their latest versions, so each file is parsed once. Only
    the settlement dates of a changed folder's lines are reconciled again. An index from settlement date to report
    folder determines which stored lines need to be read.
    """

    source = "report_files"

    @property
    def result(self) -> Table:
        return self._table("open_breaks", "settle_date")

    def update(self, batch_df: DataFrame) -> None:
        manifest = self._table("settlement_files", "report_date")
        files_df = scan_archive(batch_df).filter(is_in("kind", UNWIND_KINDS))
        dates = collect_distinct_dates(files_df, "report_date")
        manifest_df = union_with_stored(
            files_df.drop("file_bytes"), manifest, dates
        ).distinct()
        latest_df = materialize(
            semi_join(
                get_latest_reports(manifest_df, UNWIND_KINDS), files_df, ["file_path"]
            )
        )
        run_concurrently(
            self.inputs.spark,
            lambda: self._apply(files_df, latest_df, dates),
            lambda: manifest.replace_dates(manifest_df),
        )

    def _apply(
        self, files_df: DataFrame, latest_df: DataFrame, dates: list[date]
    ) -> None:
        """Upsert the reports in ``latest_df``: those files in ``files_df`` that are now the latest version."""
        line_table = self._table("settlement_lines", "report_date")
        folder_index = self._table("settling_folders", "settle_date")
        latest_files_df = files_df.join(
            broadcast_if_small(latest_df.select("file_path")), "file_path", "left_semi"
        )
        new_lines_df = materialize(
            filter_data_rows(read_reports(latest_files_df, UNWIND_KINDS, MONEY_TYPE))
        )
        # The index is append-only and written first: an extra entry costs a read, but a missing one would lose lines.
        folder_index.append(
            new_lines_df.filter("settle_date IS NOT NULL")
            .select(*FOLDER_KEY, "settle_date")
            .distinct()
        )
        if line_table.exists:
            days_df = _get_settlement_days(
                union_by_name(
                    [
                        semi_join(line_table.read(dates), latest_df, FOLDER_KEY),
                        new_lines_df,
                    ]
                )
            )
            settle_dates = collect_distinct_dates(days_df, "settle_date")
            folders_df = semi_join(
                with_columns(folder_index.read(settle_dates), prime="broker"),
                days_df,
                _SETTLEMENT_DAY_KEY,
            )
            stored_df = semi_join(
                line_table.read(collect_distinct_dates(folders_df, "report_date")),
                folders_df,
                FOLDER_KEY,
            )
            merged_df = materialize(
                union_by_name(
                    [
                        anti_join(stored_df, latest_df, [*FOLDER_KEY, "kind"]),
                        new_lines_df,
                    ]
                )
            )
            tickets_df = self.inputs.table("cash_tickets").filter(
                is_in("date_settle", settle_dates)
            )
            breaks_df = _compute_open_breaks(
                self.inputs.replacing(cash_tickets=tickets_df), merged_df
            )
            self.result.replace(
                semi_join(breaks_df, days_df, _SETTLEMENT_DAY_KEY),
                ["fund", "prime"],
                covering=days_df,
            )
        else:
            self.result.overwrite(_compute_open_breaks(self.inputs, new_lines_df))
        # Write the lines last, so a batch retried before this point can still see the lines it supersedes.
        line_table.replace(new_lines_df, ["fund", "broker", "kind"], covering=latest_df)


def _compute_open_breaks(inputs: Inputs, lines_df: DataFrame) -> DataFrame:
    return (
        CashPlan(inputs)
        .given(report_lines=lines_df)
        .unwind_breaks.filter("status <> 'MATCH'")
    )


def _get_settlement_days(df: DataFrame) -> DataFrame:
    return materialize(
        project(
            df.filter("settle_date IS NOT NULL"), "fund", "settle_date", prime="broker"
        ).distinct()
    )
