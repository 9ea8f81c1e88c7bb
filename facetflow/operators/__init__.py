"""Table-level operators that the warehouse's jobs are composed of."""
