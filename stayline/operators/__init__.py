"""DataFrame-in, DataFrame-out operators. They depend on column names, but not on paths or jobs."""
