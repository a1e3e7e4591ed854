"""Reading source tables, publishing versioned tables, and validating landed CSV lines."""
