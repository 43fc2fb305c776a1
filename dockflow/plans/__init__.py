"""Composed jobs: each reads the landed feed tables from a folder and returns
a DataFrame (writing its tables on the way where the job owns a table)."""
