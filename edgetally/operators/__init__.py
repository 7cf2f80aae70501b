"""DataFrame -> DataFrame transformations; each works on batch and, where
Spark allows, on streaming DataFrames."""
