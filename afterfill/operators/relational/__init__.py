"""Domain-independent operators: lookups, as-of joins, row numbering and two-sided comparison."""
