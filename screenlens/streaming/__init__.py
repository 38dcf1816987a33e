"""Streaming queries that keep result tables up to date as Parquet files arrive in an input folder.

None of them sets a watermark, because rows may arrive days or years late and must not be dropped. Their state is
either bounded by the number of calendar periods or kept on disk, in stored tables or Spark's keyed state store,
rather than in memory.
"""
