"""Row-level expressions, as Columns or Spark SQL strings. All of them run in the JVM."""
