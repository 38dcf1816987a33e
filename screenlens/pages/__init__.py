"""Captured pages: select the current capture for each URL and extract the fields of each page kind."""
