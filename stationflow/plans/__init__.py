"""Jobs a user runs. Each takes a SparkSession and the folder holding the project's tables."""
