"""DataFrame operators shared by the cleaners, checks and reports."""
