"""Column expressions. All are Spark built-ins that stay inside whole-stage code generation."""
