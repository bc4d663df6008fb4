"""Reconcile the book's cash tickets against broker settlement reports to produce the daily breaks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.functions.dates import add_weekdays, shift_weekdays
from afterfill.functions.sql import literal, is_in
from afterfill.operators.cash import breaks, brokers
from afterfill.operators.cash.book import (
    CASH_PRIMES,
    LOOKBACK_WEEKDAYS,
    book_cash_events,
)
from afterfill.operators.cash.lookback import RUN_KEY, report_notices, get_expected_runs
from afterfill.operators.fallbacks import select_ms_settlement_files
from afterfill.operators.reference import flag_own_accounts
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.compare import TOLERANCE
from afterfill.operators.relational.frames import (
    filter_accepted,
    project,
    rejected,
    union_by_name,
)
from afterfill.operators.securities.lines import unmapped_securities
from afterfill.plans.base import Plan, step
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.archive import scan_archive, scan_folders
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import filter_data_rows, read_reports

CASH_KINDS = tuple(dict.fromkeys((*brokers.UNWIND_KINDS, *brokers.DIVIDEND_FILTERS)))


class CashPlan(Plan):
    """Cash reconciliation for the run dates in ``scope``, reading only the report types in ``kinds``.

    If ``last_weekday`` is set, GS reset interest is looked up on the month's last weekday instead of its last
    calendar day.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        kinds: Sequence[str] = CASH_KINDS,
        tolerance: Decimal = TOLERANCE,
        last_weekday: bool = False,
    ):
        super().__init__(inputs, scope)
        self.kinds = kinds
        self.tolerance = tolerance
        self.last_weekday = last_weekday

    @step
    def checked_events(self) -> DataFrame:
        return book_cash_events(self.inputs.scan_ledger("cash_tickets", self.scope))

    @step
    def book_unwinds(self) -> DataFrame:
        return filter_accepted(self.checked_events).filter("event_kind = 'UNWIND'")

    @step
    def book_dividends(self) -> DataFrame:
        """Book dividends that settle within the lookback window or on the ``book_date`` of an in-scope broker dividend."""
        tickets = self.inputs.scan_ledger(
            "cash_tickets", replace(self.scope, start=None, end=None)
        )
        if self.scope.start:
            is_reported_date = is_in(
                "date_settle",
                filter(
                    None, collect_distinct_dates(self.broker_dividends, "book_date")
                ),
            )
            tickets = tickets.filter(
                f"{self.lookback.covers(day='date_settle')} OR {is_reported_date}"
            )
        return filter_accepted(book_cash_events(tickets)).filter(
            "event_kind = 'DIVIDEND'"
        )

    @property
    def lookback(self) -> Scope:
        """The scope extended back by the ``LOOKBACK_WEEKDAYS`` weekdays that every run searches."""
        return replace(
            self.scope,
            start=self.scope.start
            and shift_weekdays(self.scope.start, -LOOKBACK_WEEKDAYS),
        )

    @cached_property
    def earlier_trade_dates(self) -> list[date]:
        """Distinct trade dates of the in-scope unwinds that were traded before the ``lookback`` window."""
        if not self.scope.start:
            return []
        return collect_distinct_dates(
            self.book_unwinds.filter(f"trade_date < {literal(self.lookback.start)}"),
            "trade_date",
        )

    @step
    def archive(self) -> DataFrame:
        """Report files in the lookback window, plus each older unwind's folder (fund, prime broker and trade date)."""
        files = self.inputs.table("report_files")
        lookback_files = scan_archive(files, self.lookback)
        if not self.earlier_trade_dates:
            return lookback_files
        unwind_folders = project(
            self.book_unwinds, "fund", broker="prime", report_date="trade_date"
        )
        return union_by_name(
            [
                lookback_files,
                scan_folders(files, unwind_folders, self.earlier_trade_dates),
            ]
        )

    @step
    def report_lines(self) -> DataFrame:
        return read_reports(self.archive, self.kinds, MONEY_TYPE).drop(
            "layout", "sheet_name", "balance"
        )

    @step
    def rows(self) -> DataFrame:
        return flag_own_accounts(filter_data_rows(self.report_lines), self.accounts)

    @step
    def unwind_lines(self) -> DataFrame:
        return brokers.unwind_lines(self.rows)

    @step
    def broker_unwinds(self) -> DataFrame:
        unwinds = brokers.broker_unwinds(
            self.unwind_lines, self.book_unwinds, self.offers
        )
        return self.scope.restrict(unwinds, day="settle_date")

    @step
    def broker_dividends(self) -> DataFrame:
        dividends = brokers.broker_dividends(
            self.rows, select_ms_settlement_files(self.archive), self.offers
        )
        return self.scope.restrict(dividends, day="run_date")

    @step
    def interest(self) -> DataFrame:
        financing = brokers.reset_financing(
            self.rows, self.book_unwinds, self.last_weekday
        )
        return self.scope.restrict(financing, day="run_date")

    @step
    def unwind_breaks(self) -> DataFrame:
        return breaks.reconcile_unwinds(
            self.book_unwinds, self.broker_unwinds, self.tolerance
        )

    @step
    def dividend_breaks(self) -> DataFrame:
        reconciled = breaks.reconcile_dividends(
            self.book_dividends, self.broker_dividends, self.tolerance
        )
        return self.scope.restrict(reconciled, day="run_date")

    @step
    def report(self) -> DataFrame:
        self.prepare("unwind_breaks", "dividend_breaks", "interest")
        return breaks.build_break_report(
            self.unwind_breaks, self.interest, self.dividend_breaks
        )

    @step
    def notices(self) -> DataFrame:
        """Notices of missing or invalid reports, including for runs left with nothing to reconcile as a result."""
        pending_dividends = self.book_dividends.filter(
            f"NOT {is_in('prime', breaks.DIVIDEND_RUN_LAGS)}"
        )
        pending_runs = project(
            pending_dividends, "fund", "prime", run_date=add_weekdays("settle_date", 1)
        )
        run_sources = [
            self.report,
            get_expected_runs(self.accounts, self.scope, CASH_PRIMES),
            pending_runs,
        ]
        runs_in_scope = self.scope.restrict(
            union_by_name(df.select(*RUN_KEY) for df in run_sources), day="run_date"
        )
        return report_notices(
            runs_in_scope.distinct(), self.book_unwinds, self.report_lines
        )

    @step
    def unmapped(self) -> DataFrame:
        """Broker identifiers with no matching ticker. Their rows are excluded from the reconciliation."""
        return unmapped_securities(
            UNWIND=self.broker_unwinds, DIVIDEND=self.broker_dividends
        )

    @step
    def rejects(self) -> DataFrame:
        """Book events and broker lines rejected for a missing ticker or date."""
        book_rejects = project(
            rejected(self.checked_events),
            "fund",
            "prime",
            source="'cash_tickets'",
            row_id="cash_id",
            reason="reject_reason",
        )
        broker_rejects = project(
            rejected(self.unwind_lines),
            "fund",
            prime="broker",
            source="file_path",
            row_id="line_no",
            reason="reject_reason",
        )
        return union_by_name([book_rejects, broker_rejects])
