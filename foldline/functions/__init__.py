"""Column expressions. They read no table and start no job."""
