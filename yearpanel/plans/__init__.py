"""Named jobs: each takes a Spark session and the input folder and returns a DataFrame."""
