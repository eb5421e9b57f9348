"""Jobs over the upload tables: each function takes ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``uploads``,
``log_rows`` and, where a job needs them, ``prefix_cuts``, ``interventions``
and ``path_choices``.  Parameters default to the values the analysis pages
use and can be overridden by keyword.
"""
