"""Column expressions shared by the jobs: payload codec, keys, UTC time."""
