"""Jobs over a folder of tables.

Each job takes ``(spark, root)``, reads the tables it needs from ``root``
and returns a lazy DataFrame; ``write_*`` / ``run_*`` helpers persist
results where a job's output is itself a stored table.
"""
