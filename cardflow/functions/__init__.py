"""Column builders: every function here returns a ``Column`` made of Spark
built-ins, so the expressions stay inside whole-stage code generation."""
