"""Column expressions shared by the operators: business predicates, exact rounding,
UTC calendar helpers, display labels and generated identifiers. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
