"""Jobs that chain operators, store results and report outcomes."""
