"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
input tables it needs from ``data_dir`` and returns its result as a
DataFrame; jobs with a saved output also write it below the session's shared
folder (see :mod:`lexicell.sources.workspace`)."""
