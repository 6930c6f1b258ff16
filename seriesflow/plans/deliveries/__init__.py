"""Jobs that load and inspect the contents of downloaded files and workbooks."""
