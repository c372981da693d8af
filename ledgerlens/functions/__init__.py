"""Column functions: text parsing, account vocabulary, display formats."""
