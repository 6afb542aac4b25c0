"""Column expressions: normal forms, nested-struct helpers, ids, listing and offer fields."""
