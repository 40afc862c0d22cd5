"""End-to-end jobs. Each job takes a SparkSession and the folder holding the
input tables, and returns a DataFrame; jobs that maintain stored tables write
them under the session's warehouse (see ``transitlens.session``)."""
