"""The analyses: one function per report, taking (spark, tables_dir)."""
