"""Data sources and sinks: input tables, XML pages, JSON documents and output tables."""
