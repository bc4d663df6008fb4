"""Build resolved holdings from broker position and rate reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from afterfill.functions.amounts import parse_amount
from afterfill.operators.fallbacks import BOAML_RATE_KINDS, select_boaml_rate_files
from afterfill.operators.holdings import spreads
from afterfill.operators.holdings.positions import (
    apply_security_overrides,
    normalise_positions,
)
from afterfill.operators.reference import flag_own_accounts
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.frames import (
    filter_accepted,
    with_columns,
    project,
    rejected,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up, semi_join, anti_join
from afterfill.operators.securities.resolution import resolve_primary_listing
from afterfill.plans.base import Plan, step
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.archive import scan_archive, scan_folders
from afterfill.sources.inputs import Inputs
from afterfill.sources.layouts import LAYOUTS, POSITION_LAYOUTS, get_layout_kinds
from afterfill.sources.reports import filter_data_rows, get_file_errors, read_reports
from afterfill.sources.zipped import read_zipped_lines
from afterfill.workspace import materialize

POSITION_KINDS = get_layout_kinds(POSITION_LAYOUTS)
# Broker report types that contain swap positions.
SWAP_KINDS = (
    *(kind for kind in POSITION_KINDS if kind.endswith("_swap")),
    "ms_positions",
)
RATE_KINDS = (*BOAML_RATE_KINDS, "ubs_rates", "jpm_rates", "ms_rates")
# Matches the rate files inside the MS stock-loan zip archive.
LOAN_RATE_MEMBER_PATTERN = "*LOANRATES*.txt"


def read_loan_rate_lines(archive: DataFrame) -> DataFrame:
    """Read the data and status lines of the MS stock-loan reports, with ``rate`` as a percentage."""
    return with_columns(
        read_zipped_lines(archive, LAYOUTS["ms_loan"], LOAN_RATE_MEMBER_PATTERN),
        rate=parse_amount("rate"),
    )


class SpreadPlan(Plan):
    """Financing spreads derived from broker rate reports."""

    always_shared = (
        *Plan.always_shared,
        "rate_lines",
        "loans",
        "rates",
        "history_lines",
    )

    @step
    def rate_lines(self) -> DataFrame:
        return self._with_stand_ins(
            read_reports(self.archive, RATE_KINDS), BOAML_RATE_KINDS
        )

    def _with_stand_ins(self, lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Append a fallback file for each BOAML file that is empty on a fund's first date in scope.

        The fallback is read from the fund's latest report date before the scope.
        """
        if self.scope.start is None:
            return lines
        lines = materialize(lines)
        files = self.inputs.table("report_files")
        first_dates = aggregate_by(self.archive, ["fund"], run_date="min(report_date)")
        first_files = semi_join(
            select_boaml_rate_files(self.archive, lines, kinds),
            first_dates,
            ["fund", "run_date"],
        )
        empty_files = materialize(
            anti_join(first_files, filter_data_rows(lines), ["file_path"]).select(
                "fund", "kind"
            )
        )
        if empty_files.isEmpty():
            return lines
        prior_files = scan_archive(
            files, replace(self.scope, start=None, end=self.scope.start - timedelta(1))
        )
        folders = materialize(
            aggregate_by(prior_files, ["fund"], report_date="max(report_date)").join(
                empty_files, "fund"
            )
        )
        return union_by_name(
            [
                lines,
                read_reports(
                    scan_folders(
                        files, folders, collect_distinct_dates(folders, "report_date")
                    ),
                    kinds,
                ),
            ]
        )

    @step
    def loans(self) -> DataFrame:
        return read_loan_rate_lines(self.archive)

    @step
    def weighted_spreads(self) -> DataFrame:
        rows = flag_own_accounts(filter_data_rows(self.rate_lines), self.accounts)
        boaml_lots = spreads.extract_boaml_lots(
            rows, select_boaml_rate_files(self.archive, self.rate_lines)
        )
        lots = union_by_name(
            [boaml_lots, spreads.extract_ubs_lots(rows), spreads.extract_ms_lots(rows)]
        )
        return spreads.weighted_spreads(self.scope.restrict(lots, day="report_date"))

    @step
    def rates(self) -> DataFrame:
        self.prepare("weighted_spreads", "loans")
        mean_spreads = spreads.mean_spreads(filter_data_rows(self.rate_lines))
        return spreads.build_rate_lookup(
            self.weighted_spreads,
            mean_spreads,
            flag_own_accounts(self.loans, self.accounts),
        )

    @step
    def history_lines(self) -> DataFrame:
        """Lines of the BOAML extracts and of each fund's latest MS report, which already includes all earlier dates."""
        latest_ms_dates = aggregate_by(
            self.archive.filter("kind = 'ms_rates'"),
            ["fund"],
            last_date="max(report_date)",
        )
        files = look_up(self.archive, latest_ms_dates, "fund").filter(
            "kind <> 'ms_rates' OR report_date = last_date"
        )
        return self._with_stand_ins(
            read_reports(files, ("boaml_extract", "ms_rates")), ["boaml_extract"]
        )

    @step
    def history(self) -> DataFrame:
        rows = flag_own_accounts(filter_data_rows(self.history_lines), self.accounts)
        files = select_boaml_rate_files(
            self.archive, self.history_lines, ["boaml_extract"]
        )
        lots = union_by_name(
            [
                spreads.extract_boaml_lots(rows, files),
                spreads.extract_ms_lots(rows, whole_history=True),
            ]
        )
        first_ric = "min_by(ric, coalesce(line_no, 0))"
        return spreads.weighted_spreads(
            self.scope.restrict(lots, day="report_date"), ric=first_ric
        ).selectExpr(
            "fund",
            "report_date AS rate_date",
            "src",
            "security_id",
            "side",
            "ric",
            "spread",
        )


class HoldingsPlan(SpreadPlan):
    """Positions read from the report types in ``kinds``."""

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        kinds: Sequence[str] = POSITION_KINDS,
    ):
        super().__init__(inputs, scope)
        self.kinds = kinds

    @step
    def checked_positions(self) -> DataFrame:
        report_lines = read_reports(self.archive, self.kinds)
        master = self.inputs.table("security_master")
        return normalise_positions(
            report_lines, self.kinds, self.accounts, self.lines, master
        )

    @step
    def positions(self) -> DataFrame:
        return filter_accepted(self.checked_positions)

    @step
    def corrected(self) -> DataFrame:
        self.prepare("positions", "master")
        return apply_security_overrides(self.positions, self.ref_data, self.master)

    @step
    def resolved(self) -> DataFrame:
        return resolve_primary_listing(self.corrected, self.master)

    @step
    def priced(self) -> DataFrame:
        """Positions with financing spreads attached and identifiers left as reported."""
        self.prepare("positions", "rates")
        return spreads.attach_spreads(self.positions, self.rates)

    @step
    def holdings(self) -> DataFrame:
        """Positions with spreads and resolved identifiers. Rates are joined on the identifiers as reported."""
        self.prepare("priced", "master")
        return resolve_primary_listing(
            apply_security_overrides(self.priced, self.ref_data, self.master),
            self.master,
        )

    @step
    def rejects(self) -> DataFrame:
        """Unreadable position and rate files, and lines that could not be parsed into positions."""
        rate_file_errors = get_file_errors(self.rate_lines, self.loans)
        position_rejects = rejected(self.checked_positions).select(
            "src_file", "line_no", "bb_code", "reject_reason"
        )
        return union_by_name(
            [
                position_rejects,
                project(
                    rate_file_errors, src_file="file_path", reject_reason="problem"
                ),
            ]
        )
