"""Jobs that take a Spark session and an input folder and return a DataFrame."""
