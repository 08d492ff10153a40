"""DataFrame-to-DataFrame operators: reports, checks and analytics."""
