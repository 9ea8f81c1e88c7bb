"""Typed readers for the four raw sources and the table publishing sink."""
