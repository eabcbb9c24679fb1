"""Report tables for the dashboards.

Unless documented otherwise, a report takes dashboard sales (``operators.enrichment.prepare_dashboard_sales`` or
``sources.csv_files.read_curated_sales``), includes duplicate sales, and treats null keys as a separate group.
"""
