"""Jobs that fetch, land, read and monitor raw JSON responses."""
