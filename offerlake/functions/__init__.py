"""Column expressions. All run in the JVM except HTML parsing and Unicode normalization."""
