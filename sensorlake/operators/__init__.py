"""DataFrame-to-DataFrame operators, each taking its inputs and parameters
explicitly (no hidden clock, no fixed paths)."""
