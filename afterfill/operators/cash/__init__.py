"""Daily cash reconciliation between the book and five prime brokers, plus broker cash and margin balances."""
