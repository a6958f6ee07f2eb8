"""Typed scans of the site's tables and logs, parsing of raw JSON bodies,
and versioned snapshot writes."""
