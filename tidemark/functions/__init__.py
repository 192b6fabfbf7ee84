"""Column helpers (pure ``Column -> Column`` functions, all JVM-side built-ins)."""
