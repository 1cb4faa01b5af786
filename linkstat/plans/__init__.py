"""Named jobs over a folder of staged registry tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Shared
intermediate tables (the cleaned registries, the name resolution and the
linked base) are written once per session to the shared checkpoint folder
and read back by later jobs; see :mod:`linkstat.plans.stages`.
"""
