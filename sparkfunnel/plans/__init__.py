"""Query jobs: each takes ``(spark, base)``, where ``base`` is the folder holding the input
tables, and returns a DataFrame.  Jobs that publish a table write it to a fresh run folder
under the shared root and return a DataFrame over the written files."""
