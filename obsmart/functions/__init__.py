"""Column expressions composed of Spark built-ins. Unparseable input yields null instead of raising an error."""
