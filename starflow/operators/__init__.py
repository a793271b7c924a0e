"""Reusable DataFrame operators: named quality rules, keyed merges and lookup joins."""
