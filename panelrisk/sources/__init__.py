"""Readers and writers: input tables, workbook exports, stage tables, model bundles and models."""
