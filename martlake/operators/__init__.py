"""Relational building blocks: input cleaning, the gold joins, file layout, checks, itemsets, models."""
