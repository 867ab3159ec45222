"""Query history sources: the live service, its published log, recorded API pages and export files."""
