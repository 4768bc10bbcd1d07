"""Readers and writers: tables, patient files, scoring requests, predictions and models."""
