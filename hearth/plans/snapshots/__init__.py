"""Monthly instrument snapshots from landed provider responses: allow-listed
attributes, corporate actions, earnings dates, quarantine of bad responses and
attribute changes between runs."""
