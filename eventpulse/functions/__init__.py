"""Column expressions shared by the jobs: time, JSON and names."""
