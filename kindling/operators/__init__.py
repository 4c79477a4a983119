"""Table-to-table operators built from DataFrame expressions."""
