"""Complete jobs: each takes a session and the sources, runs its loads and returns what was stored.

A job keeps its tables and files under `folder`. Given the folder of an earlier run it continues
from there; without one it works in a new folder in the cluster's shared scratch space.
"""
