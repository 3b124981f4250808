"""gridlens: Spark jobs for an electric utility's service-request reporting.

The library turns raw order-system extracts, a code dictionary, a network register, an employee
directory, a hand-kept watch list and outage facts into one enriched row per recent service
request, plus the requests whose description repeats.  Every step is a DataFrame transformation,
so Catalyst plans the whole report as one job and the work scales out with the cluster.
"""

from gridlens.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
