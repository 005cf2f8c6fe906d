"""Column expressions shared by all jobs: rounding, money sums, time parts, trip ids and labels."""
