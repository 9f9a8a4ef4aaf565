"""Generic DataFrame operators with no insurance-specific logic.

Each is designed to handle data skew, where a single key accounts for a large share of all rows.
"""
