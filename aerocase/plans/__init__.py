"""Loads, warehouse import, analyses, quality reports and jobs."""
