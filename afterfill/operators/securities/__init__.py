"""Security identification: the security master, tradable lines, and the identifiers that link them."""
