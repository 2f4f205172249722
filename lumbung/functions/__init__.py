"""JVM-native column expressions for exact arithmetic, dates and text."""
