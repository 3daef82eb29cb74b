"""Column -> Column building blocks: text parsing, factor scores and decision rules."""
