"""The accounting rules upstream of the warehouse: prices, charges, refunds and contract spend."""
