"""Table I/O: schema definitions, input readers, the table store and exports."""
