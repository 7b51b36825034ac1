"""certloom: training and certification compliance analytics on Apache Spark.

From tables of employees, departments, courses, training requests, the expiry
queue, notifications and logged calls, the package builds compliance reports,
applies enrollments, exam results, expiry sweeps and reviews as batch or
streaming jobs, and audits the data and the access log.  Every job is a
DataFrame plan: Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
