"""Column expression helpers. All use built-in Spark expressions and run in the JVM."""
