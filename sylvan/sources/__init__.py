"""Readers and writers: fixed-schema tables, CSV, saved GeoJSON and survey
responses, and shapefile folders."""
