"""Where events come from and where they land: bronze tables, NDJSON landing
folders and topic messages."""
