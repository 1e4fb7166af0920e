"""End-to-end jobs.  Each job is a function ``job(spark, root, ...)`` reading the
tables under ``root`` and returning its result as a DataFrame.  Jobs that must
write files or run as streams do so under a fresh folder in the session's
shared work folder (``spark.checkpoint.dir``) unless told where."""
