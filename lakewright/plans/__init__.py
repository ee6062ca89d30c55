"""Jobs that compose operators into single-purpose pipelines.

Each module exposes two kinds of function. Entry points take DataFrames, a lake and parameters, and
are called by a scheduler. Standalone jobs take ``(spark, data_dir)``, run on the datasets in that
directory, send any writes to a temporary lake, and return their result.
"""
