"""Jobs: each a function of (spark, path) over a folder of raw tables."""
