"""crawlframe: catalogue data from stored web pages, as Spark jobs.

Pages that an outside crawler fetched are scanned from a table or a stream;
the jobs plan request URLs, extract typed profile, video and photo records
from the HTML, clean their values, follow links by joining, and apply
pagination, search and top-k — all as DataFrame plans.
"""
