"""Ready-made jobs: read a folder of tables, answer one question.

Every public function here takes ``(spark, tables_dir, **parameters)`` and
returns a lazy DataFrame; parameters default to the settings of the
pipeline and of the dashboard examples. Reference SQL constants (DuckDB
dialect, over views named like the tables) state what some of the answers
are and are used by the tests.
"""
