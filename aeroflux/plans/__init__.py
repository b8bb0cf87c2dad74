"""Runnable jobs: each takes a session and the folder holding the tables.

``reports`` works on stored position reports, ``steps`` on queue records.
"""
