"""Column expressions made of built-in functions. None depends on the session's time zone."""
