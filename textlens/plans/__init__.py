"""Named analyses over a data folder; each is ``(spark, data_dir) -> DataFrame``."""
