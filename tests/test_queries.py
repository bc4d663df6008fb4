"""Check every query on the sample tables against a SQL or Python reference, or against error bounds for estimates."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pytest

from afterfill.functions.sql import case_by_key
from afterfill.operators.cash.brokers import UNWIND_KINDS, UNWIND_FILTERS
from afterfill.operators.relational.frames import filter_accepted
from afterfill.plans.cash import CashPlan
from afterfill.plans.holdings import HoldingsPlan
from afterfill.queries import (
    archive,
    cash,
    holdings,
    mail,
    month_end,
    securities,
    trades,
)
from afterfill.queries.sql import build_statement
from afterfill.sources.inputs import Inputs
from afterfill.sources.mail import extract_attachments
from tests.bruteforce.basics import Record, group_rows
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.plans import get_query_plan, watching_checkpoints

QUERIES_WITH_SQL_REFERENCE = {
    archive: "scan_report_archive",
    securities: """security_master_asof security_aliases lookup_ticker clean_identifiers complete_sedols
        futures_contracts futures_multiplier_asof""",
    cash: "book_cash_events attach_fx business_calendar unsettled_accruals daily_activity",
    month_end: "swap_unrealised_pnl physical_market_value swap_positions cumulative_share",
    trades: """assign_trading_date market_close_snapshot decode_orders enrich_orders explode_allocations
        rescale_allocations allocate_fills allocated_trades unknown_fund_trades settlement_dates markets_without_lag
        trade_charges clean_dates clean_manual_tickets feed_fund_fills feed_order_import feed_boaml feed_gs
        feed_platform feed_intraday trade_capture_run stream_intraday_fills unlisted_tickers""",
}
SQL_NAME_OVERRIDES = {
    "trade_capture_run": "feed_manifest",
    "stream_intraday_fills": "current_intraday_fills",
}
QUERIES_WITH_PYTHON_REFERENCE = {
    archive: """latest_report read_delimited_reports read_workbook_reports read_zipped_reports conform_report_rows
        carried_cells clean_amounts assign_funds fallback_report ingest_broker_reports""",
    securities: "complete_identifiers clean_rics security_lineage unmapped_securities suggest_ticker_mappings",
    holdings: """holdings_gs holdings_gs_swaps holdings_gs_custody holdings_cs holdings_boaml holdings_ubs holdings_jpm
        holdings_ms holdings_cicc holdings_bbg apply_security_overrides resolve_primary_listing assign_row_ids
        weighted_spreads mean_spreads attach_spreads flag_expiring financing_cost_rollup consolidate_holdings
        spread_history reconcile_positions""",
    cash: """scan_ledger lookback_reports broker_unwinds broker_dividends reset_financing reconcile_unwinds
        reconcile_dividends break_totals rank_breaks cash_break_report cash_balances broker_margin
        stream_cash_breaks cash_break_register""",
    month_end: """admin_valuations nav_swap_lines admin_dividend_accruals reconcile_swap_valuation
        reconcile_physical_valuation reconcile_nav_swaps""",
    mail: "extract_attachments match_mail_rules filter_attachments classify_recaps latest_attachments mailbox_intake",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def resolve_queries(names_by_module):
    return [
        getattr(module, name)
        for module, names in names_by_module.items()
        for name in names.split()
    ]


@pytest.fixture(scope="module")
def run(request, spark, folder):
    """Yield a query runner that checks every plan and returns an Arrow table. Selected queries are prefetched in parallel."""

    def assert_scalable(plan):
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    def run_and_validate(query):
        result_df = query(spark, folder)
        assert_scalable(get_query_plan(result_df))
        arrow_table = result_df.toArrow()
        assert arrow_table.num_rows > 0
        return arrow_table

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in module_items if hasattr(item, "callspec"))
    with watching_checkpoints(assert_scalable):
        pool = ThreadPoolExecutor(4)
        futures = {
            case["query"]: pool.submit(run_and_validate, case["query"])
            for case in cases
            if "query" in case
        }
        yield lambda query: (
            futures.pop(query).result() if query in futures else run_and_validate(query)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", resolve_queries(QUERIES_WITH_SQL_REFERENCE))
def test_query_matches_sql_reference(query, run, duck):
    expected = duck.sql(
        build_statement(SQL_NAME_OVERRIDES.get(query.__name__, query.__name__))
    ).to_arrow_table()
    actual = run(query)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


@pytest.mark.parametrize("query", resolve_queries(QUERIES_WITH_PYTHON_REFERENCE))
def test_query_matches_python_reference(query, run, brute_force):
    has_rounded_diff = (
        query.__module__ == month_end.__name__
        and query.__name__.startswith("reconcile")
    )
    assert_same_rows(
        run(query),
        getattr(brute_force, query.__name__),
        rounded=["diff"] if has_rounded_diff else [],
    )


def test_approx_percentiles_are_within_rank_tolerance(run, brute_force):
    two_sided_breaks = [
        row
        for row in brute_force.reconcile_unwinds
        if row.diff and "MISSING" not in row.status
    ]
    sizes_by_prime = {
        prime: sorted(abs(row.diff) for row in rows)
        for (prime,), rows in group_rows(two_sided_breaks, "prime").items()
    }
    actual = run(cash.break_size_percentiles).to_pylist()
    assert {row["prime"] for row in actual} == sizes_by_prime.keys()
    for row in actual:
        values = sizes_by_prime[row["prime"]]
        assert (row["diff_count"], row["max_diff"]) == (len(values), values[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            tolerance = 0.001 * len(values) + 1
            assert row[column] in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * len(values)) <= tolerance
            ]


def test_approx_distinct_counts_are_within_five_percent(run, duck):
    expected = duck.sql("""
        SELECT emsx_exchange, snapshot_at::date, count(*), count(DISTINCT emsx_sequence), count(DISTINCT emsx_ticker)
        FROM blotter_snapshots WHERE msg_sub_type = 'O' AND emsx_exchange IS NOT NULL
        GROUP BY GROUPING SETS ((1, 2), (1))""").fetchall()
    actual = {
        (row["emsx_exchange"], row["snapshot_date"]): row
        for row in run(trades.blotter_distinct_counts).to_pylist()
    }
    assert len(actual) == len(expected)
    for exchange, snapshot_date, row_count, *distinct_counts in expected:
        row = actual[exchange, snapshot_date]
        assert row["row_count"] == row_count
        assert [row["order_count"], row["ticker_count"]] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_estimated_spreads_halve_mean_baseline_error_on_holdout_day(run, brute_force):
    holdout_date = max(row.report_date for row in brute_force.financed_swaps)
    train_rows = [
        row
        for row in brute_force.financed_swaps
        if row.report_date < holdout_date and row.ref_spread is not None
    ]
    mean_by_side = {
        side: mean(row.ref_spread for row in rows)
        for (side,), rows in group_rows(train_rows, "side").items()
    }
    actual = run(holdings.estimate_missing_spreads)
    holdout_rows = [
        row for row in brute_force.financed_swaps if row.report_date == holdout_date
    ]
    assert_same_rows(actual.drop_columns("estimated_spread"), holdout_rows)
    assert actual["estimated_spread"].null_count == 0
    labelled_rows = [row for row in actual.to_pylist() if row["ref_spread"] is not None]
    mean_abs_error = mean(
        abs(row["estimated_spread"] - row["ref_spread"]) for row in labelled_rows
    )
    assert (
        mean_abs_error
        <= mean(
            abs(mean_by_side[row["side"]] - row["ref_spread"]) for row in labelled_rows
        )
        / 2
    )


def test_every_live_order_is_either_allocated_or_rejected(run, duck):
    unallocated_sql = f"""SELECT trade_date, emsx_sequence FROM ({build_statement("decode_orders")})
        EXCEPT SELECT trade_date, emsx_sequence FROM ({build_statement("allocated_trades")})"""
    rejects = [
        row
        for row in run(trades.rejected_orders).to_pylist()
        if "exchange" not in row["reject_reason"]
    ]
    assert sorted(
        (row["trade_date"], row["emsx_sequence"]) for row in rejects
    ) == sorted(duck.sql(unallocated_sql).fetchall())


def test_order_numbers_are_unique_per_trade_date(run):
    key_counts = Counter(
        (row["trade_date"], row["order_number"])
        for row in run(trades.assign_order_refs).to_pylist()
    )
    assert set(key_counts.values()) == {1}


def test_delivered_file_record_counts_match_trailers(run, duck):
    daily_counts_sql = f"SELECT count(*), count(*) FROM ({build_statement('feed_boaml')}) GROUP BY trade_date ORDER BY trade_date"
    files = run(trades.delivered_boaml_files).sort_by("file_name").to_pylist()
    assert [
        (file["record_count"], file["trailer_count"]) for file in files
    ] == duck.sql(daily_counts_sql).fetchall()


@pytest.mark.parametrize(
    ("query", "key", "kept", "kept_key"),
    [
        (
            holdings.rejected_positions,
            "src_file line_no",
            "holdings_boaml",
            "src_file line_no",
        ),
        (
            cash.rejected_cash_lines,
            "source row_id",
            "broker_unwinds",
            "src_file line_no",
        ),
        (
            mail.rejected_attachments,
            "message_id attachment_no",
            "extract_attachments",
            "message_id attachment_no",
        ),
    ],
)
def test_accepted_and_rejected_rows_are_disjoint(
    query, key, kept, kept_key, run, brute_force
):
    rejected_keys = {
        tuple(row.values()) for row in run(query).select(key.split()).to_pylist()
    }
    assert not rejected_keys & {row.key(kept_key) for row in getattr(brute_force, kept)}


def extract_keys(arrow_table, key_columns):
    return [
        tuple(row.values())
        for row in arrow_table.select(key_columns.split()).to_pylist()
    ]


def test_every_attachment_is_either_accepted_or_rejected(
    run, spark, folder, brute_force
):
    key_columns = "message_id attachment_no"
    output_keys = [
        row.key(key_columns) for row in brute_force.extract_attachments
    ] + extract_keys(run(mail.rejected_attachments), key_columns)
    assert sorted(output_keys) == collect_sorted_rows(
        extract_attachments(Inputs(spark, folder).table("mail_messages")),
        *key_columns.split(),
    )


def test_every_position_is_either_accepted_or_rejected(run, spark, folder, brute_force):
    key_columns = "src_file line_no"
    output_keys = [
        row.key(key_columns) for row in brute_force.consolidate_holdings
    ] + extract_keys(run(holdings.rejected_positions), key_columns)
    positions_df = HoldingsPlan(Inputs(spark, folder)).checked_positions.filter(
        "line_no IS NOT NULL"
    )
    assert sorted(key for key in output_keys if key[1]) == collect_sorted_rows(
        positions_df, *key_columns.split()
    )


def test_every_cash_line_is_either_accepted_or_rejected(run, spark, folder, duck):
    plan = CashPlan(Inputs(spark, folder), kinds=UNWIND_KINDS)
    rejects = run(cash.rejected_cash_lines)
    event_keys = duck.sql(
        """
        SELECT 'cash_tickets', cash_id FROM cash_tickets WHERE prime IN ('GS', 'BOAML', 'UBS', 'JPM', 'MS')
        AND (event_name = 'close trade' AND on_swap = 'SWAP' OR event_name = 'cash dividend' AND currency = 'USD')"""
    )
    line_keys = collect_sorted_rows(
        plan.rows.filter(case_by_key("kind", UNWIND_FILTERS, "false")),
        "file_path",
        "line_no",
    )
    accepted_keys = collect_sorted_rows(
        filter_accepted(plan.checked_events), "'cash_tickets'", "cash_id"
    )
    accepted_keys += collect_sorted_rows(
        filter_accepted(plan.unwind_lines), "file_path", "line_no"
    )
    assert sorted(accepted_keys + extract_keys(rejects, "source row_id")) == sorted(
        event_keys.fetchall() + line_keys
    )


def test_most_book_accruals_match_admin_for_each_component(run):
    reconciled_rows = map(Record, run(month_end.reconcile_nav_accruals).to_pylist())
    for (component,), rows in group_rows(reconciled_rows, "component").items():
        # Allow DIFF for payables: each prime broker's total sums dozens of lines, and usually at least one has an error.
        allowed_statuses = (
            ("MATCH", "DIFF") if component == "SWAP_PAYABLE" else ("MATCH",)
        )
        assert (
            mean(
                row.status in allowed_statuses
                for row in rows
                if row.book_amount is not None
            )
            > 0.5
        ), component


def test_unreadable_files_yield_no_cells(run, brute_force):
    cells = (
        brute_force.read_delimited_reports
        + brute_force.read_workbook_reports
        + brute_force.read_zipped_reports
    )
    unreadable_paths = set(run(archive.unreadable_reports)["file_path"].to_pylist())
    assert not unreadable_paths & {cell.file_path for cell in cells}
    assert unreadable_paths >= {
        file.file_path for file in brute_force.latest_report if not file.file_bytes
    }
