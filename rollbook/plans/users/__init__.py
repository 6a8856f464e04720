"""Jobs that load, clean and analyse the users table."""
