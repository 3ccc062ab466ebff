"""End-to-end jobs, one subpackage per business domain.

Each domain has DataFrame-in/DataFrame-out builders (pure transformations, no
actions) and a ``jobs`` module whose functions take ``(spark, data_dir)``,
read the raw tables under ``data_dir``, run the builders and, where the job
publishes a table, write it.
"""
