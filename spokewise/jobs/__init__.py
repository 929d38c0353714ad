"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of landed Parquet tables laid out as described in
:mod:`spokewise.sources.tables`. Every function returns a lazy DataFrame;
sink jobs write their reports into a fresh folder under the session's
checkpoint root and return what they read back.
"""
