"""Configuration for the markets the desk trades. All times are in the desk's local time."""

# Maps the order system's exchange codes to markets.
EXCHANGE_MARKETS = {
    "C1": "CN",
    "C2": "CN",
    "CH": "CN",
    "IS": "IN",
    "KS": "KR",
    "TT": "TW",
    "TB": "TH",
    "IJ": "ID",
    "SP": "SG",
    "MK": "MY",
    "PM": "PH",
    **{market: market for market in ("JP", "AU", "NZ", "HK", "US", "NO")},
}

# When a market's orders become final, as an offset from the start of the trade date: 29:10 is 05:10 the next day.
CUT_OFFS = {
    **dict.fromkeys(("NZ", "AU", "TW", "JP", "KR"), "16:10:00"),
    **dict.fromkeys(("CN", "HK", "ID", "MY", "PH", "SG", "IN", "TH"), "21:10:00"),
    "NO": "29:10:00",
    "US": "30:45:00",
}

# Each day's last snapshot before this time is archived.
END_OF_DAY = "18:30:00"

# Settlement lag in weekdays for markets that differ from the default; None means no lag has been agreed.
SETTLEMENT_LAGS = {"CN": 0, "IN": 1, "PH": 3, "NO": None}
DEFAULT_SETTLEMENT_LAG = 2

# Levies on physical trades, as a fraction of trade value.
TRADE_TAXES = {"HK": 0.001}
OTHER_LEVIES = {"HK": 0.000077, "SG": 0.0004}
