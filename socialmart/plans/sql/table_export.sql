SELECT f.format, c.* FROM comments c, (VALUES ('parquet'), ('json'), ('csv')) f(format)
