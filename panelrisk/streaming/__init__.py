"""Keeping the panel current as exports arrive: batch upserts and a streaming job."""
