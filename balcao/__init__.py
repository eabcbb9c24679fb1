"""Retail sales ETL, dashboard reports and nearest-neighbour classification on Apache Spark."""
