"""Jobs per domain; each takes (spark, dataset folder) and returns a DataFrame."""
