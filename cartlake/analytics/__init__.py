"""Business reports. Each takes `(spark, source_dir)` and reads source or bronze tables."""
