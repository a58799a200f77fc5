"""Column expressions: business rules and conversions that stay inside the JVM."""
