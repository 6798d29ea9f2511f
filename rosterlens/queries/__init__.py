"""Built-in queries over a data directory containing the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to a scratch directory, which exists until the application ends. To keep the outputs, call
the job in ``rosterlens.plans`` or ``rosterlens.streaming`` with your own output directory.
"""
