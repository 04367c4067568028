"""Output sinks: partitioned tables, published CSV files and logs."""
