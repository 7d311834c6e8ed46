"""Readers and writers: declared schemas, rule tables, listing pages, object
inventories, CSV, snapshots and text files."""
