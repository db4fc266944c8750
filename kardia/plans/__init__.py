"""Named jobs.  Each takes ``(spark, data_dir)``, reads the survey tables of that
folder and returns one DataFrame; jobs with required side outputs write them below the
shared folder named by ``spark.checkpoint.dir``."""
