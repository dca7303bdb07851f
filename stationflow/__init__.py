"""stationflow: bulk extract planning, report ingest and store audits for weather-station time series on Spark.

The package is organised by what each part does:

- ``sources``   readers for the catalogues, registries, report files and the observation store
- ``sinks``     writers for observations, ledgers, payload registries and station lists
- ``functions`` column expressions shared by the operators (series codes, dates, text rules)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     the jobs a user runs, each taking a SparkSession and a table folder
- ``streaming`` the continuous report ingest
"""

__version__ = "0.1.0"
