"""Star builders, table contracts, calendar series, graph and learning jobs."""
