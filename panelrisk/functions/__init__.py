"""Spark SQL expression builders."""
