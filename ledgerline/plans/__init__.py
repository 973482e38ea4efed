"""End-to-end jobs over the stored tables.

Each job takes a session and the folder holding the input tables, runs its
plan, writes what it must keep, and returns the result DataFrame.
"""
