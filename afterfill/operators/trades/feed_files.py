"""File formats for the trade feeds, with the column headers and constant values specified by each recipient."""

from afterfill.functions.dates import format_compact_date
from afterfill.sinks.formats import FileFormat

_BLANK = "NULL"
_LEG_SORT_ORDER = ("emsx_sequence", "leg_no")
_FILL_SORT_ORDER = ("origin = 'TICKET'", "origin_id", "leg_no")

FUND_FILLS_FILE = FileFormat(
    "feed_fund_fills",
    path="funds/{fund}/fills_{day}.csv",
    day="trade_date",
    order=_FILL_SORT_ORDER,
    fields={
        "CFD": "swap",
        "Ticker & Exc": "ticker",
        "Long Description": "name",
        "B/S": "side",
        "Amount": "quantity",
        "Price": "price",
        "Broker ID": "exec_broker",
        "Prime": "prime",
        "As of Dt": "trade_date",
        "Stl Date": "settle_date",
        "Commission": "0",
        "Tkt #": _BLANK,
        "Type": "entry_type",
        "Full Net Amt": "net_amount",
        "Setl Total in Setl C": "settle_total",
        "Short Note1": "short_notes",
        "Order Num": "origin_id",
        "basket": "basket",
        "trader": "trader",
        "emsx_notes": "notes",
        "allocation": "allocation",
    },
)

ORDER_IMPORT_FILE = FileFormat(
    "feed_order_import",
    path="funds/{fund}/order_import_{day}.csv",
    day="trade_date",
    order=_LEG_SORT_ORDER,
    titles=False,
    fields={
        "ticker": "ticker",
        "executing broker": "exec_broker",
        "fund": "fund",
        "side": "side",
        "shares": "quantity",
        "price": "price",
        "prime": "prime",
        "strategy": "strategy",
        "swap": "swap",
        "order type": "order_type",
        "limit price": _BLANK,
        "notes": "notes",
        "time in force": "tif",
        "algorithm": _BLANK,
        "parameters": _BLANK,
    },
)

GS_FILE = FileFormat(
    "feed_gs",
    path="brokers/GS/tradefile.csv.{day}",
    day="trade_date",
    order=_LEG_SORT_ORDER,
    quote_text=True,
    fields={
        "Order number": "order_number",
        "Activity": "'N'",
        "Account": "account",
        "Security": "security_id",
        "Broker": "exec_broker",
        "Custodian": "prime",
        "Transaction type": "transaction_type",
        "Settlement Ccy": "settle_currency",
        "Trade date": "string(order_date)",
        "Settle date": format_compact_date("settle_date"),
        "Quantity": "quantity",
        "Commission": "commission",
        "Price": "price",
        "Accrued interest": _BLANK,
        "Sec Fee": _BLANK,
        "Trade tax": "trade_tax",
        "Misc money": "misc_money",
        "Net amount": _BLANK,
        "Principal": _BLANK,
        "Description": _BLANK,
        "Reserved1": _BLANK,
        "Reserved2": _BLANK,
        "Reserved3": _BLANK,
        "Is_CFD": "swap",
        "Clearing Agent": _BLANK,
    },
)

PLATFORM_FILE = FileFormat(
    "feed_platform",
    path="funds/{fund}/platform_trades_{day}.csv",
    day="trade_date",
    order=_FILL_SORT_ORDER,
    fields={
        "ClientOrderID": "order_id",
        "Security Type": "security_type",
        "Security Currency": "currency",
        "Security Description": "name",
        "Buy/Sell/Short/Cover": "side_code",
        "ID Source": "'Bloomberg Ticker'",
        "Security Id": "ticker",
        "Fill Qty": "quantity",
        "Fill Price": "price",
        "Trade Date": format_compact_date("trade_date"),
        "Settlement Date": format_compact_date("settle_date"),
        "Execution Broker": "exec_broker",
        "Clearing Agent": "prime",
        "FX Rate": "fx",
        "Commission": "commission",
        "Expenses": "fee",
        "Settle Currency": "settle_currency",
        "Fund": "fund",
    },
)

INTRADAY_FILE = FileFormat(
    "feed_intraday",
    path="intraday/{account}/{feed_variant}_{day}.csv",
    day="trade_date",
    order=_LEG_SORT_ORDER,
    fields={
        "Trade Date": "date_text",
        "Account Id": "account",
        "Counterparty Code": "'Internal'",
        "Transaction Type": "transaction_type",
        "Identifier": "ticker",
        "Identifier Type": "'Bloomberg Yellow'",
        "Quantity": "quantity",
        "Trade CCY": "currency",
        "Trade Price": "price",
        "Settle CCY": "settle_currency",
        "TRS ID": "trs_id",
    },
)


def build_boaml_file_format(client_code: str, batch_no: int = 1) -> FileFormat:
    """Build the BOAML trade file format, with the BOAML-assigned client code in the file name, header and trailer."""
    if not client_code.isalnum():
        raise ValueError("a client code consists of letters and digits")
    return FileFormat(
        "feed_boaml",
        path=f"brokers/BOAML/{client_code}_EQTradeFile_{{day}}000000{batch_no}.txt",
        day="trade_date",
        order=_LEG_SORT_ORDER,
        separator="|",
        titles=False,
        header=f"TRADE|{batch_no}|{{day}}000000|{client_code}",
        trailer=f"{client_code}|{batch_no}|{{count}}",
        fields={
            "Prime Broker Account Number": "account",
            "Unused Field": _BLANK,
            "Trading Unit": _BLANK,
            "Trading Sub-Unit (Deal Id)": _BLANK,
            "Record Type": "'N'",
            "Transaction Type": "transaction_type",
            "Client Transaction ID": "emsx_sequence",
            "Client Block Id": _BLANK,
            "Client Original Transaction Id": _BLANK,
            "Client Asset Type": "'EQ'",
            "Client Product Id Type": "'SEDOL'",
            "Client Product Id": "product_id",
            "Country of Trading": _BLANK,
            "Client Product Description": "description",
            "Client Executing Broker": "exec_broker",
            "Trade Date": "order_date",
            "Contractual Settlement Date": "settle_date",
            "Spot Date": _BLANK,
            "Price": "price",
            "Issue Currency": "currency",
            "Settlement Currency": "currency",
            "Cost Basis FX Rate": _BLANK,
            "Quantity": "quantity",
            "Commission Amount": "commission",
            "Commission Rate": _BLANK,
            "Commission Type": "'A'",
            "SEC Fee": "0",
            "Fee Type 1": _BLANK,
            "Fee Amount 1": _BLANK,
            "Fee Type 2": "'LEVY'",
            "Fee Amount 2": "fee",
            "Fee Type 3": "'STAMP'",
            "Fee Amount 3": "0",
            "Fee Type 4": _BLANK,
            "Fee Amount 4": _BLANK,
            "Fee Type 5": "'OTHER'",
            "Fee Amount 5": "0",
            "Accrued Interest": "0",
            "Net Amount": "net_amount",
        },
    )
