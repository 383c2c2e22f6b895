"""Row-level expressions, built as Spark SQL strings so that they compose easily and run in the JVM."""
