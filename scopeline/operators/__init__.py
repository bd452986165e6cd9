"""Relational operators that preserve parallelism on heavily skewed keys."""
