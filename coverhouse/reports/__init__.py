"""Business metrics computed from the latest version of each source record.

Code values are matched exactly, and nulls form a separate group in aggregations.
"""
