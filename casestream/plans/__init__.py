"""Jobs that compose operators into study stages, each a function of (spark, data_dir)."""
