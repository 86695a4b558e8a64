"""The jobs, one module per area.

Every job is a function of DataFrames (so jobs chain with ``df.transform``
and tests can feed small frames) plus a ``run_<job>(spark, data_dir)``
entry point that reads the landed tables from ``data_dir`` and returns the
result DataFrame without collecting it.
"""
