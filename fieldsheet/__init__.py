"""fieldsheet: profile, clean, prepare and classify raw tables with Spark.

Every operator is a plain function over DataFrames (or a fitted model that carries
small state such as means, modes or dictionaries), so jobs compose with
``DataFrame.transform`` and Catalyst plans each one as a whole.

Subpackages:

- ``sources``: readers for parquet tables, headed CSV exports and text files.
- ``functions``: column expressions (safe casts, predicates, recodes).
- ``operators``: table operators (selection, filters, profiles, repair, features,
  splitting, classification, evaluation, ordering, sketches).
- ``plans``: the jobs built from them, one function per job taking
  ``(spark, tables_dir)``.
- ``streaming``: the same jobs kept current over arriving files.
"""

__version__ = "0.1.0"
