"""Models trained on orders. Each aggregates the orders in a single pass and fits on the result."""
