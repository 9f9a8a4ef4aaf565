"""Schemas and storage backends for the operational source tables."""
