"""Predefined jobs for the gazetteer dataset.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that publish data also take an
`output` directory. If a job has a SQL equivalent, the query is stored next to its code; see `tablewarden.jobs`.
"""
