"""Analytical reports on archive and landing data.

An `archive` argument holds nested posts, one row per fetched copy. A `landed` argument has the landing
schema, and reports on it count duplicate rows unless documented otherwise.
"""
