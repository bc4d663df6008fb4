"""Month-end reconciliations against the fund administrator. Each writes one report per fund and month end."""

from pyspark.sql import DataFrame

from afterfill.operators.securities.lines import unmapped_securities
from afterfill.operators.valuation.administrator import PHYSICAL_PRODUCT, SWAP_PRODUCT
from afterfill.operators.valuation.breaks import MONTH_END_KEY
from afterfill.plans.month_end import MonthEndPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.files import write_files
from afterfill.sinks.formats import FileFormat
from afterfill.sinks.logs import run_log
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import get_file_errors
from afterfill.workspace import materialize


def reconcile_swap_valuation(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile unrealised P&L per swap, ranked by administrator value minus book value."""
    return _reconcile_valuation(
        _build_plan(inputs, scope), SWAP_PRODUCT, "swap_valuation", output
    )


def reconcile_physical_valuation(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile market value per physical holding, ranked by administrator value minus book value."""
    return _reconcile_valuation(
        _build_plan(inputs, scope), PHYSICAL_PRODUCT, "physical_valuation", output
    )


def reconcile_nav_swaps(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile swap positions per prime across the book, its cash adjustments and the NAV pack."""
    plan = _build_plan(inputs, scope)
    unmapped = unmapped_securities(NAV_SWAP=plan.nav_swaps)
    with run_log(
        output,
        "nav_swaps",
        unmapped_securities=unmapped,
        unreadable_files=get_file_errors(plan.nav_sheets),
    ):
        return _publish("nav_swaps", plan.nav_swap_breaks, output, scope)


def reconcile_nav_accruals(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile the remaining NAV components: dividend, swap and interest accruals, and physical positions."""
    plan = _build_plan(inputs, scope).sharing("accrual_sheets", "admin_accruals")
    log_dfs = {
        "unmapped_securities": unmapped_securities(
            ACCRUAL=plan.admin_accruals.filter("security_id IS NOT NULL")
        ),
        "unreadable_files": get_file_errors(plan.accrual_sheets),
        "missing_packs": plan.missing_accrual_packs,
    }
    with run_log(output, "nav_accruals", **log_dfs):
        return _publish("nav_accruals", plan.nav_accrual_breaks, output, scope)


def _build_plan(inputs: Inputs, scope: Scope) -> MonthEndPlan:
    scope.forbid("brokers", because="the administrator values a fund whole")
    return MonthEndPlan(inputs, scope).sharing("valuation_lines", "nav_sheets")


def _reconcile_valuation(
    plan: MonthEndPlan, product: str, report_name: str, output: str
) -> DataFrame:
    unmapped = unmapped_securities(VALUATION=plan.valuations_of(product))
    with run_log(
        output,
        report_name,
        unmapped_securities=unmapped,
        unreadable_files=get_file_errors(plan.valuation_lines),
    ):
        return _publish(report_name, plan.valuation_breaks(product), output, plan.scope)


def _publish(
    report_name: str, breaks: DataFrame, output: str, scope: Scope
) -> DataFrame:
    report_format = FileFormat(
        report_name,
        path="month_end/{fund}/{day}/" + report_name + ".csv",
        day="valuation_date",
        order=("rank_no",) if "rank_no" in breaks.columns else (),
        fields={
            column: column for column in breaks.columns if column not in MONTH_END_KEY
        },
    )
    report = materialize(breaks)
    write_files(report, report_format, output, scope)
    return report
