"""Scoring and segmentation models, trained with Spark ML on all rows.

Each job saves its fitted model under `folder`, which defaults to a new shared scratch directory.
"""
