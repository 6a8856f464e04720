"""Jobs that import users from and export users to other systems."""
