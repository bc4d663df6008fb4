"""Position report layouts, mapping source headers to canonical field names."""

from afterfill.sources.layouts.model import ContainerFormat, Layout

# Maps each section heading in the order management system's export to its prime broker.
EXPORT_SECTION_PRIMES = {
    "GS": "GS",
    "GSI": "GS",
    "BBG": "BBG",
    "BOAML": "BOAML",
    "BOAML-PT": "BOAML",
    "CS": "CS",
    "CICC": "CICC",
}

POSITION_LAYOUTS = (
    Layout(
        "gs_swap",
        separator="|",
        header_line=2,
        additive=True,
        columns={
            "Contract ID": "src_ref",
            "Underlyer Name": "name",
            "Underlyer Bloomberg Code": "bb_code",
            "Underlyer RIC": "ric",
            "Underlyer Sedol": "sedol",
            "Underlyer ISIN": "isin",
            "Long/Short": "flag",
            "Traded Quantity": "quantity",
            "Initial / Reset Net Price": "net_price_usd",
            "Initial/Reset Net Notional": "net_notional_usd",
            "Underlyer Currency": "curr_underlying",
            "Contract CCY": "curr_swap",
            "FX Contract to Underlyer": "fx_rate",
            "Benchmark": "ref_index",
            "Benchmark Rate %": "rate",
            "Spread L/S (bps)": "spread",
            "Total Interest Accrued": "accrued_interest_usd",
            "Dividend Accrued": "accrued_div_usd",
            "Dividend %": "div_pct",
        },
    ),
    Layout(
        "gs_custody",
        separator="|",
        header_line=2,
        additive=True,
        columns={
            "Product Type": "product",
            "Product Description": "name",
            "Underlying Sedol": "sedol",
            "Sedol": "sedol2",
            "Underlying ISIN": "isin",
            "ISIN": "isin2",
            "Long Short Flag": "flag",
            "Trade Date Quantity": "quantity",
            "Ending Local Base FX Rate": "inverse_fx",
            "Ending USD Price": "net_price_usd",
            "Ending Local Price": "net_price_local",
            "local market value": "net_notional_local",
        },
    ),
    Layout(
        "gs_custody",
        form="gs_custody_underlyer",
        marker="Underlyer Bloomberg Code",
        separator="|",
        header_line=2,
        additive=True,
        columns={
            "Product Type": "product",
            "Product Description": "name",
            "Bloomberg Code": "alt_code",
            "Underlyer Bloomberg Code": "bb_code",
            "Sedol": "sedol",
            "Underlyer Report Product ID": "sedol2",
            "Underlyer ISIN": "isin",
            "L/S": "flag",
            "TD Qty Close": "quantity",
            "Exposure FX Base Rate": "fx_rate",
            "USD Price": "net_price_usd",
            "Price": "net_price_local",
            "Initial Notional (Local)": "net_notional_local",
        },
    ),
    Layout(
        "cs_swap",
        additive=True,
        columns={
            "Entity": "entity",
            "Account Name / Account": "account",
            "Description": "name",
            "SEDOL": "sedol",
            "ISIN": "isin",
            "Long / Short": "flag",
            "Quantity": "quantity",
            "Swap Number": "src_ref",
            "Cost Price": "net_price_usd",
            "Cost Notional": "net_notional_local",
            "Implied Cost Notional [USD]": "net_notional_usd",
            "Local CCY": "curr_underlying",
            "Swap Pay CCY": "curr_swap",
            "Cost FX": "fx_rate",
            "Reference Rate": "ref_index",
            "All In Base Rate": "rate",
            "Spread BPS": "spread",
            "MTM Unpaid Interest": "accrued_interest_usd",
            "MTM Unpaid Dividends / Coupons": "accrued_div_usd",
            "Dividend / Coupon %": "div_pct",
        },
    ),
    Layout(
        "cs_physical",
        additive=True,
        columns={
            "Account Name / Account": "account",
            "Description": "name",
            "Sedol": "sedol",
            "Security ID": "sedol",
            "Trade Date Quantity": "quantity",
            "Price": "net_price_local",
            "Price (USD)": "net_price_usd",
            "Trade Date Market Value": "net_notional_local",
            "Trade Date Market Value (USD)": "net_notional_usd",
            "CCY": "curr_underlying",
            "Exchange Rate": "fx_rate",
        },
    ),
    Layout(
        "boaml_physical",
        additive=True,
        columns={
            "Asset Class": "product",
            "Position Type": "code",
            "Product Full Description": "name",
            "SEDOL": "sedol",
            "ISIN": "isin",
            "Bloomberg Ticker": "bb_code",
            "Long/Short Indicator": "flag",
            "TD Quantity": "quantity",
            "Local CCY Clean Price": "net_price_local",
            "TD Net MV Local CCY": "net_notional_local",
            "Base Price": "net_price_usd",
            "TD Net MV Base CCY": "net_notional_usd",
            "Pricing Currency": "curr_underlying",
            "ISO Currency Code": "currency",
            "SD Cash Reporting CCY": "balance",
        },
    ),
    Layout(
        "boaml_swap",
        date_format="MM/dd/yyyy",
        additive=True,
        columns={
            "Client": "account",
            "Product Type": "product",
            "Underlying - Description": "name",
            "Underlying Sedol": "sedol",
            "Underlying ISIN": "isin",
            "BB Ticker": "bb_code",
            "Primary Ric Code": "ric",
            "Underlying Internal ID": "internal_id",
            "Position -  Quantity": "quantity",
            "Position ? Loc Price": "net_price_local",
            "Position - Cost Basis": "net_price_usd",
            "Underlying - CCY": "curr_underlying",
            "Swap Currency": "curr_swap",
            "Swap Admin No": "src_ref",
            "Spread": "spread",
            "Maturity Date": "maturity",
        },
    ),
    Layout(
        "boaml_futures",
        additive=True,
        carried=("account",),
        columns={
            "Client": "account",
            "Bloomberg Code": "bb_code",
            "Scrip Name": "name",
            "Closing Bal. Long/Short (-) (Qty)": "balance",
            "Sett. Price (INR)": "net_price_local",
            "MTM Value (INR)": "net_notional_local",
        },
    ),
    Layout(
        "ubs_swap",
        additive=True,
        carried=("account",),
        columns={
            "Account Name": "account",
            "Security Description": "name",
            "SEDOL": "sedol",
            "BB Ticker": "bb_code",
            "Bloomberg Ticker": "alt_code",
            "TD Quantity": "quantity",
            "Cost Price (Swap)": "net_price_usd",
            "Market Value (Swap)": "net_notional_usd",
        },
    ),
    Layout(
        "ubs_physical",
        additive=True,
        carried=("account", "account_id"),
        columns={
            "Account Name": "account",
            "Reference Account ID": "account_id",
            "Security Description": "name",
            "SEDOL": "sedol",
            "ISIN": "isin",
            "Trade Date Quantity": "quantity",
        },
    ),
    Layout(
        "jpm_swap",
        additive=True,
        carried=("account", "src_ref"),
        columns={
            "Fund": "account",
            "Swap Deal Reference": "src_ref",
            "Underlier Name": "name",
            "Bloomberg Code": "bb_code",
            "Sedol Code": "sedol",
            "Traded Position": "quantity",
            "Weighted Average Price": "net_price_usd",
            "Underlying Market Value": "net_notional_usd",
            "Average Financing Spread": "spread",
            "Current Average Benchmark Rate": "rate",
            "Reporting Currency": "curr_swap",
            "Termination Date": "maturity",
        },
    ),
    Layout(
        "jpm_physical",
        additive=True,
        carried=("account",),
        columns={
            "Account Name": "account",
            "Security ID": "sedol",
            "Security Description": "name",
            "Long Short Indicator": "flag",
            "Trade Date Quantity": "quantity",
            "Market Price (Local)": "net_price_local",
            "Trade Date Market Value (Local)": "net_notional_local",
            "Market Price (Base)": "net_price_usd",
            "Trade Date Market Value (Base)": "net_notional_usd",
            "Issue Currency": "curr_underlying",
        },
    ),
    Layout(
        "ms_positions",
        preferred_mark="Earlyrun",
        carried=("account", "code"),
        columns={
            "Sub Account Name": "account",
            "Position Type": "code",
            "Security Description": "name",
            "SEDOL": "sedol",
            "RIC": "ric",
            "ISIN": "isin",
            "CUSIP": "cusip",
            "Bloomberg Ticker": "bb_code",
            "Long/Short Code": "flag",
            "Quantity": "quantity",
            "FX Rate Issue To USD": "fx_rate",
            "Notional Cost (Issue)": "net_notional_local",
            "Notional Cost (USD)": "net_notional_usd",
            "Issue Currency": "curr_underlying",
            "Swap Currency": "curr_swap",
            "Maturity Date": "maturity",
        },
    ),
    Layout(
        "cicc_swap",
        container=ContainerFormat.WORKBOOK,
        sheets=("Valuation",),
        header_line=12,
        date_format="yyyy/MM/dd",
        additive=True,
        carried=("account", "src_ref"),
        columns={
            "Account Code": "account",
            "ID": "src_ref",
            "Bloomberg Code": "bb_code",
            "Sedol Code": "sedol",
            "Security Code": "ric",
            "ISIN": "isin",
            "Remaining Qty(Trade Date)": "quantity",
            "Contract FX": "fx_rate",
            "Interest Accrued (Settle CCY)": "accrued_interest_usd",
            "Notional (Local CCY)": "net_notional_local",
            "Initial/Reset Net Price (Local CCY)": "net_price_local",
            "Notional (Settle CCY)": "net_notional_usd",
            "Financing Spread (bps)": "spread",
            "Benchmark Rate(%)": "rate",
            "Settlement CCY": "curr_swap",
            "Underlier (Local CCY)": "curr_underlying",
            "Expiry Date": "maturity",
        },
    ),
    Layout(
        "bbg_positions",
        container=ContainerFormat.WORKBOOK,
        sheets=("Positions",),
        header_line=7,
        additive=True,
        sections=tuple(EXPORT_SECTION_PRIMES),
        columns={
            "Name": "label",
            "CFD Y/N?": "flag",
            "Position": "quantity",
            "Avg Cost": "net_price_local",
            "SEC WS Fx Rate": "inverse_fx",
            "FX_Rate_Inverse": "fx_rate",
        },
    ),
)
