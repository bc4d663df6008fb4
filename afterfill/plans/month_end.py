"""Reconcile the book's lots against the administrator's workbooks to produce the month-end breaks."""

from dataclasses import replace

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.operators.relational.lookups import anti_join
from afterfill.operators.valuation import administrator, book, breaks
from afterfill.plans.base import Plan, step
from afterfill.sources.archive import get_active_files, scan_archive
from afterfill.sources.reports import filter_data_rows, read_reports
from afterfill.sources.workbooks import read_workbook_sheets


class MonthEndPlan(Plan):
    """Month-end reconciliations for the funds and dates in ``scope``."""

    @step
    def lots(self) -> DataFrame:
        return self.inputs.scan_ledger("book_holdings", self.scope)

    def month_ends(self, kind: str) -> DataFrame:
        """Return the funds and dates for which the administrator sent a workbook of the given ``kind``."""
        return self.archive.filter(f"kind = '{kind}'").selectExpr(
            "fund", "report_date AS valuation_date"
        )

    @step
    def valuation_lines(self) -> DataFrame:
        return read_reports(self.archive, ["admin_valuation"], MONEY_TYPE)

    @step
    def valuations(self) -> DataFrame:
        return administrator.admin_valuations(
            filter_data_rows(self.valuation_lines), self.offers
        )

    def valuations_of(self, product: str) -> DataFrame:
        return self.valuations.filter(f"product = '{product}'")

    def valuation_breaks(self, product: str) -> DataFrame:
        """Reconcile the unrealised P&L of swaps, or the market value of physical holdings, against the administrator's."""
        valuation_fn, value_column = {
            administrator.SWAP_PRODUCT: (book.swap_unrealised_pnl, "pnl_usd"),
            administrator.PHYSICAL_PRODUCT: (book.physical_market_value, "value_usd"),
        }[product]
        book_side = breaks.filter_to_month_ends(
            valuation_fn(self.lots), self.month_ends("admin_valuation")
        )
        return breaks.reconcile_valuation(
            book_side, value_column, self.valuations_of(product)
        )

    def sheets(self, *kinds: str) -> DataFrame:
        return read_workbook_sheets(get_active_files(self.archive, kinds))

    @step
    def nav_sheets(self) -> DataFrame:
        return self.sheets("nav_pack", "book_adjust")

    @step
    def nav_swaps(self) -> DataFrame:
        return administrator.resolve_nav_swaps(
            administrator.nav_swap_lines(self.nav_sheets), self.offers
        )

    @step
    def nav_dividends(self) -> DataFrame:
        return administrator.extract_admin_dividend_accruals(
            self.nav_sheets, self.offers, self.accounts
        )

    @step
    def nav_swap_breaks(self) -> DataFrame:
        month_ends = self.month_ends("nav_pack")
        positions = breaks.filter_to_month_ends(
            book.aggregate_swap_positions(self.lots), month_ends
        )
        adjustments = breaks.filter_to_month_ends(
            administrator.extract_book_adjustments(self.nav_sheets), month_ends
        )
        return breaks.reconcile_nav_swaps(positions, self.nav_swaps, adjustments)

    @step
    def accrual_sheets(self) -> DataFrame:
        accrual_packs = scan_archive(self.inputs.table("accrual_packs"), self.scope)
        return read_workbook_sheets(get_active_files(accrual_packs, ["nav_accruals"]))

    @step
    def admin_accruals(self) -> DataFrame:
        return administrator.admin_accruals(
            self.accrual_sheets, self.offers, self.accounts
        )

    @step
    def accrual_month_ends(self) -> DataFrame:
        """The funds and dates with a readable accrual pack."""
        return self.accrual_sheets.filter("problem IS NULL").selectExpr(
            "fund", "report_date AS valuation_date"
        )

    @step
    def missing_accrual_packs(self) -> DataFrame:
        """The month ends that have a NAV pack but no readable accrual pack."""
        return anti_join(
            self.month_ends("nav_pack").distinct(),
            self.accrual_month_ends,
            breaks.MONTH_END_KEY,
        )

    @step
    def nav_accrual_breaks(self) -> DataFrame:
        tickets = self.inputs.scan_ledger("cash_tickets", replace(self.scope, end=None))
        book_side = breaks.compute_book_accruals(
            tickets, self.lots, self.accrual_month_ends
        )
        return breaks.reconcile_nav_accruals(book_side, self.admin_accruals)
