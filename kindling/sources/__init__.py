"""Readers and writers: tables, CSV, LIBSVM, whole files, Parquet and literal rows."""
