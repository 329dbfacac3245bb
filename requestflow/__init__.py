"""Service-request analytics on Spark.

Loads API pages of service requests into a month-partitioned raw lake,
deduplicates and types them, derives response times and calendar fields,
builds five aggregate marts behind ten data-quality checks, and serves
reports and CSV exports. Everything is DataFrame code; see ``requestflow.jobs``
for one entry point per job.
"""
