"""Market data: price-history catch-up from the landed feed, duplicate bar
resolution, quote reshaping and the instrument list."""
