"""listingflow: crawl data of a job-board site as Spark jobs.

Captured pages, raw job records, the job store and the visit log become
DataFrames; extraction, cleaning, incremental loading, crawl bookkeeping and
the job report are DataFrame operators over them.
"""
