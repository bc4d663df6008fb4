"""Settlement, cash and margin report layouts, mapping source headers to canonical field names."""

from afterfill.sources.layouts.model import ContainerFormat, Layout

CASH_LAYOUTS = (
    Layout(
        "gs_activity",
        container=ContainerFormat.WORKBOOK,
        sheets=("Activity",),
        header_line=8,
        date_format="dd MMM yyyy",
        excluded_mark="AP",
        columns={
            "Open/Close": "flag",
            "Event": "event",
            "Trade Date": "trade_date",
            "Settle Date": "settle_date",
            "Underlyer RIC": "ric",
            "Underlyer Name": "name",
            "Underlyer ISIN": "isin",
            "Net Amount (Settle CCY)": "amount",
        },
    ),
    Layout(
        "gs_cash",
        container=ContainerFormat.WORKBOOK,
        sheets=("Settle Date Detail",),
        date_format="MM/dd/yy",
        excluded_mark="AP",
        columns={
            "Activity": "event",
            "Currency": "currency",
            "SettleDate": "settle_date",
            "BrokerDescription": "comment",
            "NetAmount": "amount",
        },
    ),
    Layout(
        "gs_cash",
        form="gs_cash_summary",
        container=ContainerFormat.WORKBOOK,
        sheets=("Settle Date Summary", "Trade Date Summary"),
        excluded_mark="AP",
        columns={"Currency": "currency", "Ending Balance": "balance"},
    ),
    Layout(
        "boaml_settle",
        header_line=2,
        skipped_lines=(3,),
        date_format="MM/dd/yyyy",
        columns={
            "Action": "event",
            "Reset Record Code": "code",
            "Payment Date": "settle_date",
            "Swap Reset Date": "trade_date",
            "Underlying Primary Bloomberg Code": "bb_code",
            "Total Pay CCY": "amount",
        },
    ),
    Layout(
        "ubs_settle",
        date_format="MM/dd/yyyy",
        columns={
            "Account Name": "account",
            "Settle Date": "settle_date",
            "Cancel": "cancel",
            "Close Trade": "ref",
            "RIC": "ric",
            "Security Description": "name",
            "ISIN": "isin",
            "Net PnL": "amount",
        },
    ),
    Layout(
        "ubs_activity",
        date_format="MM/dd/yyyy",
        columns={"UBS Ref": "ref", "Trade Date": "trade_date"},
    ),
    Layout(
        "ubs_cash",
        date_format="MM/dd/yyyy",
        carried=("account",),
        columns={
            "Account Name": "account",
            "Settle Date": "settle_date",
            "Trans Type": "code",
            "Cashflow Type": "event",
            "Transaction Comments": "comment",
            "Cancel": "cancel",
            "Net Amount": "amount",
        },
    ),
    Layout(
        "ubs_balance",
        columns={
            "Account Name": "account",
            "CCY": "currency",
            "SD Cash Balance (Base)": "balance",
        },
    ),
    Layout(
        "jpm_settle",
        columns={
            "Level": "level",
            "Swap Pay Date": "settle_date",
            "Bloomberg Code": "bb_code",
            "Equity Amount (Pay Currency)": "amount",
            "Financing Amount (Pay Currency)": "financing",
            "Net Amount (Pay Currency)": "net",
            "Settlement Status": "status",
            "Event": "event",
            "Trade Date": "trade_date",
        },
    ),
    Layout(
        "ms_settle",
        header_line=2,
        columns={
            "Account Number": "account",
            "Event": "event",
            "Payment Date": "settle_date",
            "Valuation Date": "value_date",
            "Effective Trade Date": "trade_date",
            "Bloomberg ID": "bb_code",
            "Amount": "amount",
            "Financing Amount": "financing",
        },
    ),
    Layout("gs_margin", container=ContainerFormat.WORKBOOK, free_form=True),
)
