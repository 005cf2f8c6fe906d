"""DataFrame-to-DataFrame operators: staging, marts, dashboard frames, profiles, checks, estimates, graphs, models."""
