"""The warehouse's jobs: staging models, dimensions, the fact, reports and checks."""
