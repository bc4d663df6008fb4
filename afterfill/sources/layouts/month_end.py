"""Month-end workbook layouts, mapping source headers to canonical field names."""

from afterfill.sources.layouts.model import ContainerFormat, Layout

# Maps each sheet of the accrual pack to the NAV component it reports.
ACCRUAL_SHEETS = {
    "Accrued Dividends": "DIVIDEND",
    "Swap Payables": "SWAP_PAYABLE",
    "Swap Interest": "SWAP_INTEREST",
    "Cash Interest": "CASH_INTEREST",
    "Physical Positions": "PHYSICAL",
}

MONTH_END_LAYOUTS = (
    Layout(
        "admin_valuation",
        container=ContainerFormat.WORKBOOK,
        sheets=("Valuation",),
        header_line=12,
        columns={
            "Asset Type": "product",
            "Investment": "security_id",
            "Description": "name",
            "Currency": "currency",
            "Final Value": "amount",
        },
    ),
    Layout(
        "nav_pack",
        form="nav_swaps",
        container=ContainerFormat.WORKBOOK,
        free_form=True,
        columns={
            "Security": "security_id",
            "Description": "name",
            "SSNC Contracts": "quantity",
            "SSNC OTE": "mtm",
            "SSNC Closing Price": "close_price",
            "Adjusted OTE Difference": "adjustment",
        },
    ),
    Layout(
        "nav_pack",
        form="nav_dividends",
        container=ContainerFormat.WORKBOOK,
        sheets=("Accrued Dividend Break Summary",),
        header_line=14,
        free_form=True,
        columns={
            "Investment Id": "security_id",
            "Cash Account": "account",
            "Accrued Amount": "amount",
        },
    ),
    Layout(
        "book_adjust",
        container=ContainerFormat.WORKBOOK,
        sheets=("summary",),
        free_form=True,
    ),
    Layout(
        "nav_accruals",
        container=ContainerFormat.WORKBOOK,
        sheets=tuple(ACCRUAL_SHEETS),
        header_line=14,
        free_form=True,
        columns={
            "Investment Id": "security_id",
            "Cash Account": "account",
            "Currency": "currency",
            "Accrued Amount": "amount",
            "Quantity": "quantity",
        },
    ),
)
