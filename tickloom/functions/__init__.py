"""Column expressions. All use Spark built-in functions and are independent of the session time zone."""
