{{table_counts}}
