"""Storage for the state that jobs persist between runs: reports, ledgers and tables."""
