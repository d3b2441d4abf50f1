"""Jobs: each is a function from input DataFrames (and explicit dates) to a DataFrame.

Every module also offers ``*_job(spark, root, ...)`` entry points that read the
input tables stored below ``root`` and run the job with its usual parameters.
"""
