"""Financing-rate report layouts, mapping source headers to canonical field names."""

from afterfill.sources.layouts.model import ContainerFormat, Layout

RATE_LAYOUTS = (
    Layout(
        "boaml_rates",
        columns={
            "Underlying Sedol": "sedol",
            "Primary RIC": "ric",
            "Underlying Internal ID": "internal_id",
            "Position": "quantity",
            "Interest Rate": "rate",
            "Long Financing Spread": "long_spread",
            "Short Financing Spread": "short_spread",
        },
    ),
    Layout(
        "boaml_extract",
        columns={
            "ACCOUNT ID": "account",
            "UNDERLYING SEDOL": "sedol",
            "PRIMARY RIC CODE": "ric",
            "UNDERLYING INTERNAL ID": "internal_id",
            "QUANTITY": "quantity",
            "BASE RATE": "rate",
            "LONG FINANCING SPREAD": "long_spread",
            "SHORT FINANCING SPREAD": "short_spread",
        },
    ),
    Layout(
        "ubs_rates",
        additive=True,
        carried=("account",),
        columns={
            "Account Name": "account",
            "Security Description": "name",
            "SEDOL": "sedol",
            "Open Quantity": "quantity",
            "Interest Spread": "spread",
            "Borrow Rate": "borrow",
        },
    ),
    Layout(
        "jpm_rates",
        columns={
            "Bloomberg Code": "bb_code",
            "Synthetic Buy / Sell": "flag",
            "Average Financing Spread": "spread",
        },
    ),
    Layout(
        "ms_loan",
        container=ContainerFormat.ZIP,
        additive=True,
        columns={
            "ACCOUNT NAME": "account",
            "CUSIP": "cusip",
            "AV DEAL RATE(%)": "rate",
        },
    ),
    Layout(
        "ms_rates",
        columns={
            "Account Name": "account",
            "Sub Account Name": "account",
            "Trade Date": "trade_date",
            "Event": "event",
            "RIC Code": "ric",
            "Ric": "ric",
            "Basket Description": "basket",
            "Spread": "spread",
            "Spread BPS": "spread",
            "Quantity": "quantity",
        },
    ),
)
