"""Readers and writers: tables, CSV folders, workbooks, date-bounded extracts, publishing."""
