"""Month-end reconciliation of the book against the administrator."""

from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.sql import case_by_key, first_matching_label
from afterfill.operators.cash.book import summarise_open_tickets
from afterfill.operators.relational.compare import (
    TOLERANCE,
    break_status,
    compare_sides,
    difference,
    side_sum,
    side_money_sum,
    side_single_value,
)
from afterfill.operators.relational.frames import with_columns, project, union_by_name
from afterfill.operators.relational.lookups import semi_join
from afterfill.operators.relational.ordering import add_row_number

MONTH_END_KEY = ("fund", "valuation_date")

# Predicates for the book's cash events that accrue until settlement, keyed by component.
ACCRUAL_COMPONENTS = {
    "DIVIDEND": "event_name = 'cash dividend'",
    "SWAP_PAYABLE": "event_name = 'close trade' AND on_swap = 'SWAP'",
    "SWAP_INTEREST": "event_name = 'reset'",
    "CASH_INTEREST": "event_name = 'interest'",
}


def filter_to_month_ends(book: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Filter the book to the funds and dates the administrator valued, renaming ``holding_date`` to ``valuation_date``."""
    return semi_join(
        book.withColumnRenamed("holding_date", "valuation_date"),
        month_ends,
        MONTH_END_KEY,
    )


def reconcile_valuation(
    book: DataFrame, value_column: str, admin: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare the book's ``value_column`` with the administrator's amount per ticker, ranked by difference."""
    keys = [*MONTH_END_KEY, "ticker"]
    sides = {
        "book": book.select(*keys, "quantity", "price", "fx_rate", value_column),
        "admin": admin.select(*keys, "amount"),
    }
    totals = compare_sides(
        sides,
        keys,
        book_quantity=side_money_sum("book", "quantity"),
        book_price=side_single_value("book", "price"),
        fx_rate=side_single_value("book", "fx_rate"),
        book_value=side_sum("book", value_column),
        admin_value=side_money_sum("admin", "amount"),
    ).filter("ticker IS NOT NULL")
    reconciled = with_columns(
        with_columns(totals, diff=_round_to_cents("admin_value - book_value")),
        status=break_status("book_value", "admin_value", "ADMIN", tolerance),
    )
    return add_row_number(reconciled, MONTH_END_KEY, "diff DESC NULLS LAST, ticker")


def reconcile_nav_swaps(
    book: DataFrame, admin: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compare the book's swap positions and cash adjustments with the NAV pack's, per prime broker and ticker.

    ``diff`` is the book's mark-to-market minus the administrator's mark-to-market and cash adjustment. The book's
    own adjustment is included only to help explain the difference.
    """
    keys = [*MONTH_END_KEY, "prime", "ticker"]
    sides = {
        "book": book.select(*keys, "quantity", "open_price", "close_price", "mtm"),
        "admin": admin.selectExpr(
            *keys, "quantity", "close_price", "mtm AS stated_mtm", "adjustment"
        ),
        "adjustments": adjustments.select(*keys, "adjustment"),
    }
    totals = compare_sides(
        sides,
        keys,
        book_quantity=to_money(_side_sum_or_zero("book", "quantity")),
        admin_quantity=to_money(_side_sum_or_zero("admin", "quantity")),
        book_open=_side_price("book", "open_price"),
        book_close=_side_price("book", "close_price"),
        admin_close=_side_price("admin", "close_price"),
        book_mtm=_side_sum_or_zero("book", "mtm"),
        admin_mtm=to_money(_side_sum_or_zero("admin", "stated_mtm")),
        book_adjustment=to_money(_side_sum_or_zero("adjustments", "adjustment")),
        admin_adjustment=to_money(_side_sum_or_zero("admin", "adjustment")),
    ).filter("prime IS NOT NULL AND ticker IS NOT NULL")
    return with_columns(
        totals, diff=_round_to_cents("book_mtm - admin_mtm - admin_adjustment")
    )


def compute_book_accruals(
    tickets: DataFrame, lots: DataFrame, month_ends: DataFrame
) -> DataFrame:
    """Compute the book's unsettled receivables, payables and share holdings at each month end, by component.

    Dividends accrue from the ex-date and are grouped per ticker; other cash accrues from the trade date and is grouped
    per prime broker and currency. A closed swap's amount is null until its financing is known, as in
    ``unsettled_accruals``.
    """
    accrual_tickets = with_columns(
        tickets, component=first_matching_label(ACCRUAL_COMPONENTS)
    ).filter("component IS NOT NULL")
    cash_balances = summarise_open_tickets(
        with_columns(
            accrual_tickets, ticker=case_by_key("component", {"DIVIDEND": "bb_code"})
        ),
        month_ends.select("valuation_date"),
        ["fund", "component", "prime", "ticker", "currency"],
        opens_on=case_by_key(
            "component", {"DIVIDEND": "date_trade_entry"}, "trade_date"
        ),
        amount="cash_local + IF(component = 'SWAP_PAYABLE', accrued_fin, coalesce(accrued_fin, 0))",
    )
    share_holdings = project(
        lots.filter("on_swap = 'PHYSICAL' AND NOT contains(bb_code, 'CASH')"),
        "fund",
        "prime",
        valuation_date="holding_date",
        component="'PHYSICAL'",
        ticker="bb_code",
        amount="quantity_adj",
    )
    return semi_join(
        union_by_name([cash_balances, share_holdings]), month_ends, MONTH_END_KEY
    )


def reconcile_nav_accruals(
    book: DataFrame, admin: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare ``compute_book_accruals`` with ``admin_accruals`` per component, prime broker, ticker and currency.

    Cash may differ by ``tolerance`` units of its currency; share counts must match exactly. Unmapped identifiers and
    accounts get separate rows, keyed by ``unmapped_id`` or ``unmapped_account``. ``unvalued_items`` counts the items
    whose amount was null and was treated as 0.
    """
    keys = [
        *MONTH_END_KEY,
        "component",
        "prime",
        "ticker",
        "currency",
        "unmapped_id",
        "unmapped_account",
    ]
    admin = with_columns(
        admin,
        unmapped_id="nvl2(ticker, NULL, security_id)",
        unmapped_account="nvl2(prime, NULL, account)",
    )
    totals = compare_sides(
        {"book": book, "admin": admin},
        keys,
        book_amount=side_money_sum("book", "amount"),
        admin_amount=side_money_sum("admin", "amount"),
        unvalued_items="sum(coalesce(unvalued, nvl2(amount, 0, 1)))",
    )
    cash_status, share_status = (
        break_status("book_amount", "admin_amount", "ADMIN", threshold)
        for threshold in (tolerance, 0)
    )
    return with_columns(
        with_columns(totals, diff=difference("admin_amount", "book_amount")),
        status=case_by_key("component", {"PHYSICAL": share_status}, cash_status),
    )


def _round_to_cents(amount: str) -> str:
    return to_money(f"bround({amount}, 2)")


def _side_sum_or_zero(side: str, column: str) -> str:
    return f"coalesce({side_sum(side, column)}, 0)"


def _side_price(side: str, column: str) -> str:
    """Build the SQL expression for one side's price: 0 if missing, null if multiple rows make it ambiguous."""
    return f"IF(count_if(side_name = '{side}') > 1, NULL, {_side_sum_or_zero(side, column)})"
