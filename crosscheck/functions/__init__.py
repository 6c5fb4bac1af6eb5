"""Column-level building blocks: rules, comparisons and repeatable hashing."""
