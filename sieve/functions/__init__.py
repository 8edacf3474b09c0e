"""Column expressions: strict cell parsing, keyed split buckets, UTC calendar helpers."""
