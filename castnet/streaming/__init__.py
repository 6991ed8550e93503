"""Structured Streaming jobs over a running crawl.

Results do not depend on arrival order, batch boundaries or restarts. Rows may arrive arbitrarily
late and any id may recur, so no watermarks are used and state grows by one small entry per id.
"""
