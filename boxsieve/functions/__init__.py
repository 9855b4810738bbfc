"""SQL expression builders and the vectorized array operations that run on executors."""
