"""Museum applications of the generic operators: spec, loads, queries, reports and jobs."""
