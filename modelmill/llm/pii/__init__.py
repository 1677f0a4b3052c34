"""PII detection and redaction using only SQL expressions, so text never leaves the JVM."""
