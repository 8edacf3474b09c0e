"""The jobs, each a function of (spark, tables_dir): risk, census, text, feed and live."""
