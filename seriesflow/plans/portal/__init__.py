"""Jobs that process crawled pages from statistical portals."""
