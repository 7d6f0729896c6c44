"""DataFrame -> DataFrame operators: staging, scoring, star schema, checks, reports."""
