"""Text-corpus preparation as Spark jobs: one module for each operator.

Every operator takes and returns DataFrames and works on whole tables. A result
column replaces an input column of the same name; all other input columns are
kept. ``tables.py`` holds the (spark, root) jobs over a folder of corpus tables.
"""
