"""Month-end reconciliation of internal book valuations against the fund administrator's valuations."""
