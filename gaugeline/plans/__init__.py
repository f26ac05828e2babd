"""Complete jobs over a folder of tables, one function per named query.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame. Jobs that write
put their output in a new folder under the session's shared root and return
what they read back.
"""
