"""Reports over the tables in a data directory. Each takes ``(spark, data_dir)``.

Days and months are in UTC. Orders have no customer id, so customers are identified by exact name.
"""
