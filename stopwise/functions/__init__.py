"""Native column expressions. Their string arguments are column names or SQL expressions."""
