"""End-to-end jobs: each reads a table folder and returns one DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
landed tables, and is composed from the operators and sources packages.
"""
