"""Whole analyses over the clean catalog, and jobs that read a folder of export tables."""
