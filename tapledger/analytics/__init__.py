"""Audits and reports. Each takes DataFrames and returns one DataFrame without publishing it."""
