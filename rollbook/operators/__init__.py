"""DataFrame operators shared across jobs, parameterized by paths, keys and categories."""
