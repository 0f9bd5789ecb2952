"""Ready-to-run jobs: each takes a SparkSession and a data folder (plus output
folders where the job writes) and returns a lazy DataFrame."""
