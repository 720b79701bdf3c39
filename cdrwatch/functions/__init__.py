"""Column expressions. Arguments are column names or SQL strings; functions ending in `_sql` return SQL strings."""
