"""Jobs: each reads its tables from a data folder, runs operators and returns a DataFrame.

Every job takes (spark, data_dir); folders for outputs and state come from
the session's shared checkpoint folder or from explicit arguments.
"""
