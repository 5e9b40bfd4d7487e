"""Apache Spark ETL that builds validated star schemas of game characters from wiki pages."""

__version__ = "0.1.0"
