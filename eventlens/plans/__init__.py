"""Domain jobs: each is a DataFrame -> DataFrame function plus a (spark, folder) wrapper."""
