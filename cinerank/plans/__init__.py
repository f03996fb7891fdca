"""Ready-made reports and jobs.

Every public function takes ``(spark, data_dir, ...)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. Module-level ``*_SQL`` constants hold
DuckDB SQL over the same tables (registered as views under their names) that
states what a report returns; the tests compare the two.
"""
