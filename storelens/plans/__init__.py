"""Report jobs taking (spark, data_dir), and runs that store many reports at once."""
