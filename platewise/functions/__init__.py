"""Scalar Spark column expressions. All use only built-in functions, so they run in the JVM."""
