"""Column expressions shared by the jobs: geometry, time and labels."""
