"""Named jobs: each takes a Spark session and the folder that holds the input
tables, plus keyword parameters whose defaults match the daily run, and
returns a DataFrame.  Some also write tables or models to the store."""
