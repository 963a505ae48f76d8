"""Registry queries: the generic operators bound to the trial export, one function per query.

Each query takes (spark, folder) and returns a lazy DataFrame over the tables in
the folder; most carry a DuckDB statement of the same result as a module constant.
"""
