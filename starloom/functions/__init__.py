"""Column helpers: JVM-side expressions, plus small Arrow-batched helpers where Spark SQL has no built-in."""
