"""Named analyses over a study folder, which contains one `<table>.parquet` for each input table.

Every plan is a function of `(spark, sf_dir)`, where `sf_dir` is the study folder. Plans that can be expressed in
plain SQL are followed by an equivalent DuckDB reference query, and the tests compare the two results.
Plans that run a job give it a new output folder under `spark.checkpoint.dir`.
"""
