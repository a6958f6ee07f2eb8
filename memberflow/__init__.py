"""memberflow: membership-site analytics as Spark DataFrame jobs.

Members, referrals, checkout reconciliation, price phases and the hourly
sales gate, course progress and email identity, computed over whole tables
and event logs with the DataFrame API and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
