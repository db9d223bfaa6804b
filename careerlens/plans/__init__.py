"""Whole jobs over stored tables.

Each public function takes ``(spark, tables_dir)`` -- a session and the
folder holding the stored Parquet tables -- and returns a lazy DataFrame that
answers one question.  Where the answer is fully determined, a DuckDB SQL
text stating the same result sits beside the function as ``<NAME>_SQL``; the
test suite runs both and compares them.
"""
