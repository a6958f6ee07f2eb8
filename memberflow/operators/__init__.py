"""DataFrame-to-DataFrame operators, grouped by area of the site."""
