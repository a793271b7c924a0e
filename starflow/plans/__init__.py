"""The marketplace model: rules, bronze, silver, gold, the batch warehouse and reports."""
